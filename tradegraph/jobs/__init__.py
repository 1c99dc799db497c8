"""Ready-made runs over a folder of tables.

Each job takes ``(spark, root)``, where ``root`` holds the tables as ``<name>.parquet``,
reads what it needs and returns the result DataFrame with its parameters at their
defaults.  Jobs whose result SQL can state exactly carry that SQL as a module constant,
used by the test suite to check the DataFrame plan against an independent engine.
"""
