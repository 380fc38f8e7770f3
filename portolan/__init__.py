"""portolan: a PySpark engine that builds and checks an arrivals star-schema warehouse.

Raw arrival records, a code-label description file, city demographics and an
airport code list are shaped into one fact and eight dimension tables stored
as Parquet, then validated and analysed.  Every step is a DataFrame function
that Spark plans and runs; nothing is computed on the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
