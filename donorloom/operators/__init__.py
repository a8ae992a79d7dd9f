"""DataFrame -> DataFrame operators of the reporting job."""
