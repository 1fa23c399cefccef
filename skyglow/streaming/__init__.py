"""Structured Streaming versions of the ingest, thinning and watchdog jobs.

Streams read landed files with a fixed schema (one envelope per row: a
broker message, or an operator command for the filter stage), collapse
repeated deliveries within a watermark, screen with the same column
expressions as batch, keep per-device filter state with
``applyInPandasWithState`` and write replay-safe tables per micro-batch.
"""
