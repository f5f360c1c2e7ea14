"""Structured Streaming jobs that survive restarts through their checkpoints."""
