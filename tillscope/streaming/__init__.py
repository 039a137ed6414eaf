"""Materialized views maintained by Structured Streaming.

Late data is never dropped, because a correction may arrive months after its order. The queries
therefore use no watermarks, and results are independent of arrival order and micro-batch size.
"""
