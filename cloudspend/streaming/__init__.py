"""Structured Streaming jobs that update tables incrementally as files land in a directory.

Cost corrections arrive weeks late and duplicate charges can arrive months apart, so no watermark
is safe and Spark's state store would grow without bound. The jobs keep their state in
partitioned tables instead. Each micro-batch reads and rewrites only the affected partitions, and
every step is idempotent. Batches can therefore arrive in any order, and a stream can stop at any
point and resume from its checkpoint.
"""
