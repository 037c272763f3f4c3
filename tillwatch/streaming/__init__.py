"""Structured Streaming jobs that write durable tables and resume from checkpoints."""
