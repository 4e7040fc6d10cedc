"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Clinical records can arrive years late and must still be processed, so no stream uses a watermark.
"""
