"""Incremental versions of the batch models, built on Structured Streaming.

Corrections arrive months late and must not be dropped, so there are no watermarks. Each job keeps one row of
state per key and selects rows by a total ordering, which makes its result independent of arrival order,
micro-batch boundaries and restarts.
"""
