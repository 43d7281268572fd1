"""Runnable jobs: one ``(spark, source_dir)`` function per report, table, check or load."""
