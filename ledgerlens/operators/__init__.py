"""Invoice-level operators: enrichment, duplicates, data quality, state."""
