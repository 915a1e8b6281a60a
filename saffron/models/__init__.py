"""Model fitting and scoring on top of ``pyspark.ml``."""
