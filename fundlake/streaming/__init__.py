"""Streaming jobs that incrementally update tables as files arrive.

No stream uses a watermark, so late rows are always applied to their event date. Batch processing
is idempotent, so a run can resume from its checkpoint after any interruption.
"""
