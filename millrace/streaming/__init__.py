"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Late data is accepted without a time limit, so a watermark could never evict state. Job state is
therefore kept in partitioned tables rather than in executor memory, and each micro-batch reads and
rewrites only the partitions it affects.
"""
