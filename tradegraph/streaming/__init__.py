"""Structured Streaming versions of the ingest and of continuously maintained metrics.

Each stream reuses the batch expressions, checkpoints its progress, and runs with
``trigger(availableNow=True)`` so it processes what has arrived and stops; starting it
again with the same checkpoint resumes where it stopped.
"""
