"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
partner tables, and returns the job's result as a lazy DataFrame.

They reproduce the documented reconciliation run (``PINNED_CLOCK``) so their
results are checkable; production callers use the plan functions directly
with their own clock, paths and targets.
"""
