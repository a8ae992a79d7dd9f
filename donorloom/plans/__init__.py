"""Table builders and the full and incremental refresh plans."""
