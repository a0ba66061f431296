"""Structured Streaming jobs and their batch-versioned result tables."""
