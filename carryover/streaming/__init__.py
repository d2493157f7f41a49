"""Incremental exports on Structured Streaming.

New rows of one input table arrive as a stream; every other table is read as it stands.
Progress is checkpointed, so a restarted query neither loses nor repeats rows.
"""

from carryover.streaming.exports import (
    candidate_export_stream,
    changed_requisitions_stream,
    email_export_stream,
    stream_table,
)

__all__ = [
    "candidate_export_stream",
    "changed_requisitions_stream",
    "email_export_stream",
    "stream_table",
]
