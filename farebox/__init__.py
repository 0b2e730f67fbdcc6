"""farebox: taxi trip loading, versioning and reporting on Spark.

Raw monthly trip files are cleaned into one typed trip schema, appended to a
month-partitioned table that keeps every row version, and read through a
latest-version view by per-driver and per-month reports.
"""

__version__ = "0.1.0"
