"""Streaming jobs that incrementally update stored tables as new files arrive.

Market data can arrive weeks late and be corrected even later, so these jobs use no watermarks.
Each table converges to its batch equivalent regardless of micro-batch order and size.
"""
