"""Batch jobs and reports.

Functions that take ``(spark, data_dir)`` run one job on the standard tables in ``data_dir`` and
return its result. Any persisted data goes to a new directory under ``spark.checkpoint.dir``.
The ``run_*`` functions are the same jobs with explicit input and output paths.
"""
