"""Whole jobs.  Each public function takes ``(spark, root)`` — ``root`` is the
folder holding the input tables as ``<name>.parquet`` — plus keyword
parameters, and returns a DataFrame."""
