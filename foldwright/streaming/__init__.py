"""Structured Streaming jobs that incrementally update a stored table as input files arrive.

Each run processes the available files and then stops. A later run with the same ``output`` directory resumes from
the stream's checkpoint, so jobs can be scheduled, stopped and restarted without losing or duplicating rows.
"""

from foldwright.streaming.metrics import stream_running_metrics
from foldwright.streaming.passengers import stream_passenger_upsert
from foldwright.streaming.policies import stream_policy_preparation

__all__ = [
    "stream_passenger_upsert",
    "stream_policy_preparation",
    "stream_running_metrics",
]
