"""Structured Streaming: stateful count windows and the streaming forms of the jobs."""
