"""Structured Streaming jobs that incrementally update a warehouse.

Each job returns its running query. With ``every=None`` it processes all available data and stops;
with a trigger interval such as ``"1 minute"`` it keeps polling. In both modes it resumes from its
checkpoint in the warehouse, and replaying a batch after a failure is idempotent.
"""
