"""Structured Streaming jobs. Each resumes from its checkpoint without data loss or duplicates.

Sales corrections can arrive weeks late, so the jobs use no watermark and never drop late data.
"""
