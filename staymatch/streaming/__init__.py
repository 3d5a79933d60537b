"""Structured Streaming versions of the preparation and serving jobs.

Each job stores its ``table`` and ``checkpoint`` under one folder. When restarted on that folder, it resumes
from the checkpoint with exactly-once semantics. There are no watermarks, so late data is never dropped.
"""
