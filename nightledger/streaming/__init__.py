"""Structured Streaming versions of the pipeline layers and the log analysis.

Every job stores its checkpoint alongside its outputs and processes micro-batches idempotently.
Together, these provide exactly-once results across restarts and failures.
"""
