"""Structured Streaming jobs. All resume from a checkpoint and handle replayed batches idempotently."""
