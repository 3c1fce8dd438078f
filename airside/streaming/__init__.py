"""Structured Streaming jobs. Each resumes from its checkpoint and writes micro-batches idempotently."""
