"""Structured Streaming jobs that incrementally update stored tables.

Plays can arrive months late and must still be counted, so no job sets a watermark or drops late data.
"""
