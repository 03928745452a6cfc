"""Structured Streaming jobs that update tables incrementally as files arrive.

The jobs never drop late data, so they use no watermarks, and each converges to the output of its batch equivalent
regardless of arrival order. A micro-batch reads the stored rows near its blocks, writes its new rows and rewrites
the segments with changed rows. All writes are idempotent, so restarting in the middle of a batch is safe.
"""
