"""Streaming jobs that update stored tables as sales or correction files arrive.

Corrections can arrive months late, so no job sets a watermark. Each micro-batch is written as a
numbered table version, which makes replaying a batch after a restart idempotent.
"""
