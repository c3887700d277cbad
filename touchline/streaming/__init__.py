"""Streaming versions of the jobs. Late rows are never dropped, and restarts neither lose nor duplicate rows."""
