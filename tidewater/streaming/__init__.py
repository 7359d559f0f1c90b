"""Structured Streaming jobs over arriving result files (restartable from checkpoints)."""
