"""Structured Streaming jobs that incrementally update warehouse tables.

Each job takes a streaming DataFrame and a warehouse and returns the started query. By default it
processes all available data and stops; pass a trigger interval as ``every`` to keep it running.
A job restarted on the same warehouse resumes from its checkpoint, and replayed micro-batches are
applied exactly once.
"""
