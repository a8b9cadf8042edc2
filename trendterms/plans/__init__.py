"""End-to-end jobs built from the operators: batch backfills and reports."""
