"""Structured Streaming jobs: tick buckets, tumbling-window counts and a
checkpointed complete-mode sink."""
