"""Loads and monitors that run on Structured Streaming and resume from a checkpoint."""
