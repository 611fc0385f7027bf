"""Structured Streaming jobs for the report feed and incoming export files.

Each ``start_*`` function takes a streaming DataFrame and an output directory, and returns the
running query. A query restarted with the same directory resumes from its checkpoint. All writes are
idempotent, so replaying a batch after a failure is safe.
"""
