"""Streaming versions of the batch jobs, which process files as they arrive.

There is no watermark because late data must not be dropped and keys never expire. State would grow
without bound in Spark's state store, so it is stored in Parquet instead, where other jobs can
query it and the usual skew handling applies to hot keys.
"""
