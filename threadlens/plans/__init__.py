"""Named queries. Each takes ``(spark, data_dir)`` and reads its input tables from ``data_dir``.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To set the output
path, call the underlying job in ``threadlens.jobs`` or ``threadlens.streaming``.
"""
