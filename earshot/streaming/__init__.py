"""Structured Streaming jobs on the live feed.

Each job has a ``start_*`` function that takes the stream and a directory for its output and
checkpoint. A query restarted on the same directory resumes from its checkpoint. The ``stream_*``
jobs process all currently available messages and return the result.
"""
