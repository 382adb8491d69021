"""Structured Streaming jobs over an event topic.

Every job pairs its sink with a checkpoint derived from one ``StreamTarget``, so a
restart resumes from the saved offsets and each record lands once. Jobs return the
``StreamingQuery``; callers choose the trigger (``availableNow`` to drain what is
retained and stop, or a processing-time interval to run until stopped).
"""

from silverline.streaming.bronze import StreamTarget, land_events
from silverline.streaming.gold import (
    latest_by_key,
    stream_late_event_report,
    stream_product_engagement,
    stream_watermarked_window_counts,
    stream_window_counts,
)
from silverline.streaming.silver import stream_silver_events

__all__ = [
    "StreamTarget",
    "land_events",
    "latest_by_key",
    "stream_late_event_report",
    "stream_product_engagement",
    "stream_silver_events",
    "stream_watermarked_window_counts",
    "stream_window_counts",
]
