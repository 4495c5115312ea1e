"""Structured Streaming jobs. Their results do not depend on batching or arrival order."""
