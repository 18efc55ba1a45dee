"""Structured Streaming jobs that update stored tables as exports arrive.

No job sets a watermark, because exports can arrive months late and must still be processed.
"""
