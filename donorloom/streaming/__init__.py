"""Continuous maintenance of the cleaned gift table from a stream of records."""
