"""Structured Streaming jobs that incrementally update tables and alerts as new data arrives."""
