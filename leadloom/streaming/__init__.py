"""Structured Streaming jobs. Each stores its tables and checkpoint in one directory and resumes from that checkpoint.

No job sets a watermark, so late data is never dropped.
"""
