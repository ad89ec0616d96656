"""Structured Streaming queries and the state they persist between micro-batches."""
