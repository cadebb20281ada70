"""Job definitions. Each job takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write data also take a ``lake``; see :func:`paystrata.storage.lake.open_lake`.
"""
