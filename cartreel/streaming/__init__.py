"""Structured Streaming jobs that update stored results and resume from checkpoints."""
