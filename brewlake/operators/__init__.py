"""DataFrame-to-DataFrame operators: cleaning, deduplication, aggregation."""
