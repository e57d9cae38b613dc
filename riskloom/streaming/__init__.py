"""Structured Streaming jobs that read from file sources.

None of the jobs uses a watermark, because late data must never be dropped. Each checkpoints to the
warehouse and writes idempotently, so a replayed micro-batch is not counted twice.
"""
