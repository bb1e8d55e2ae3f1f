"""Incremental jobs that follow landed files, with replay-safe per-batch state."""
