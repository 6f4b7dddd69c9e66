"""DataFrame operators: retail summaries, relational helpers, statistics,
hash splits, keyed upserts, snapshot versions and correction batches."""
