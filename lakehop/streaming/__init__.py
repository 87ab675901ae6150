"""Structured Streaming pipelines: topic to bronze, bronze to silver, per-batch upserts,
compaction and the runner that starts them from control rows."""
