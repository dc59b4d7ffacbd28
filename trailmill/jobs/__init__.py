"""Job entry points. Each takes a SparkSession and the location of the tables, and returns a DataFrame.

Jobs that write also take an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`. The DataFrame transformations are implemented in the other packages.
"""
