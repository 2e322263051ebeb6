"""Restartable Structured Streaming jobs. Each stores its checkpoint alongside its output."""
