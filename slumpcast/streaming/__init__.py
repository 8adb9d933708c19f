"""Streaming jobs that update tables as plays and corrections arrive.

These jobs use no watermark, so late plays are never dropped. Each job stores its checkpoint in
its output directory and resumes from it when restarted with the same directory.
"""
