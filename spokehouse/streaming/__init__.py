"""Structured Streaming jobs that keep the store and the warehouse current as data arrives."""
