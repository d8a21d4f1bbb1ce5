"""Structured Streaming jobs with checkpointed state and idempotent sinks."""

from tabrisk.streaming.jobs import (
    current_table_stream,
    decision_monitor_stream,
    intake_counts_stream,
    outcome_matching_stream,
    request_scoring_stream,
)
from tabrisk.streaming.upserts import merge_batch, read_upserted

__all__ = [
    "current_table_stream",
    "decision_monitor_stream",
    "intake_counts_stream",
    "merge_batch",
    "outcome_matching_stream",
    "read_upserted",
    "request_scoring_stream",
]
