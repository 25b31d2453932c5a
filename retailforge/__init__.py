"""retailforge: generate and maintain related retail tables with Spark.

The library builds reproducible stores, customers and orders, appends them run
by run, validates incoming batches, applies change feeds, and reports on the
tables, using DataFrame operators that scale out with the data.
"""

__version__ = "0.1.0"
