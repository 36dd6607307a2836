"""Structured Streaming jobs: checkpointed, restartable, with idempotent batch writers."""
