"""Stored tables updated incrementally by Structured Streaming.

No stream sets a watermark, so late data is never dropped. Results are independent of arrival
order, micro-batch boundaries and restarts.
"""
