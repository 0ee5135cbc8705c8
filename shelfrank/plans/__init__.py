"""Batch jobs. Each takes a SparkSession and the input location, and returns its result as a DataFrame.

Jobs that write also take `output`, the directory under which they publish their tables. It defaults
to a new directory under `spark.checkpoint.dir`.
"""
