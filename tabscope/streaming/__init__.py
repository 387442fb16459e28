"""Structured Streaming jobs: checkpointed, restartable versions of row-wise work."""
