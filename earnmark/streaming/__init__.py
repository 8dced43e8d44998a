"""Structured Streaming jobs that incrementally update stored tables as payments and orders arrive.

Payments must be counted no matter how late they arrive, so none of these jobs uses a watermark.
Each job processes the files that arrived since its last checkpoint and returns the updated table.
"""
