"""Jobs and reports, grouped by domain.

Each is a function that takes a SparkSession and the input directory and returns a DataFrame. Jobs that
persist tables also take `warehouse`, the output directory, which defaults to a new directory under the
shared checkpoint directory. The adjacent `sql/` has an equivalent DuckDB query for each exact result.
"""
