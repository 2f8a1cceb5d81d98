"""Streaming jobs. Each resumes from its checkpoint and returns the running query."""
