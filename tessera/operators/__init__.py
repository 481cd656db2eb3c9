"""General DataFrame operators: deduplication, grouped summaries, checks, schema handling."""
