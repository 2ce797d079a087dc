"""twofold: reconcile user records from two partner sources on Spark.

The library reads partner extracts (delimited exports and workbooks), cleans
them into a RAW layer that keeps every row, matches the two partners by user
id into a FINAL layer, and loads both into Spark tables, Parquet folders or a
JDBC database.  Every step is a DataFrame-to-DataFrame function, so Catalyst
plans the whole job.
"""

from twofold.context import RunClock

__all__ = ["RunClock"]
