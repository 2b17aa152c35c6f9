"""Structured Streaming versions of the loads and monitors. All resume from checkpoints with exactly-once semantics."""
