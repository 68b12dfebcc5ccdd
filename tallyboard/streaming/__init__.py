"""Incremental landing with Structured Streaming."""

from tallyboard.streaming.landing import land_usage_events, merge_entries

__all__ = ["land_usage_events", "merge_entries"]
