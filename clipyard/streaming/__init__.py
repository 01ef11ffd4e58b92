"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job streams from a table in ``source``, reading the files that land in ``NAME.parquet`` and the
commits that other jobs complete. Deletes in later commits are not propagated. A job stores its
tables and checkpoint under ``output`` and resumes from the checkpoint when restarted with the same
arguments. It processes all available data and returns its result or, given an ``interval`` such as
``"1 minute"``, keeps polling. ``files_per_batch`` limits the size of a micro-batch. The ``read_``
functions return the current result from any session.

Late data is never dropped, so no job has a watermark. Spark's state store holds only deduplication
keys; results accumulate in tables.
"""
