"""Runnable jobs.

Every job takes ``(spark, source_dir)`` -- a folder of bronze Parquet
tables -- builds its result from those tables, writes the datasets it owns
into a fresh folder under the session's shared storage, and returns the
result as a DataFrame.
"""
