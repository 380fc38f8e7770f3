"""Jobs of the arrivals warehouse: lookups, table builders, loads, checks and analytics.

Functions that take DataFrames build one table or report and never touch
storage.  Functions named `run_*` take a SparkSession and the folder of raw
sources, read what they need by column name and return the result
DataFrame; those that write tables put them in a new folder under the
session's shared checkpoint folder.
"""
