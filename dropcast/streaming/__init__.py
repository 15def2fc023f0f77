"""Structured Streaming jobs over the activity log."""

from dropcast.streaming.rates import event_rate_stream, rate_stream, run_rate_stream, windowed_counts

__all__ = ["event_rate_stream", "rate_stream", "run_rate_stream", "windowed_counts"]
