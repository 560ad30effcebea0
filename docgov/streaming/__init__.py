"""Structured Streaming jobs: triggered, checkpointed stages that resume without repeats."""
