"""Structured Streaming jobs that incrementally update workspace tables.

No job uses a watermark, because late filings must always be processed. All writes are idempotent, so replaying
a micro-batch after a restart neither loses nor duplicates rows.
"""
