"""Incident analytics on Spark.

Load, clean, report on and model public-safety incident records with
DataFrame, SQL, MLlib and Structured Streaming operations.  Every operator is
a plain function that takes and returns DataFrames, so jobs compose with
``DataFrame.transform`` and stay inside Spark's optimizer.
"""

__all__ = ["schema"]
