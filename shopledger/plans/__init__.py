"""Composite runs and the ``(spark, data_dir)`` jobs."""
