"""Batch jobs that read and write stored data and can safely be interrupted and rerun."""
