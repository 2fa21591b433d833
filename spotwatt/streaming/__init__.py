"""Structured Streaming jobs.

Corrections can arrive months late and must still be applied, so a watermark cannot bound the state store.
These streams are stateless instead: each micro-batch is merged idempotently into stored tables.
Requests are never corrected, so request scoring can also run with a watermark.
"""
