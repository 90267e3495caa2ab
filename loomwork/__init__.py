"""loomwork: clickstream, catalogue, rating, weather, versioned-cell, tiling,
graph and stream analytics written as Spark DataFrame jobs.

Every public job is a function of DataFrames (or of a SparkSession plus an input
folder) that returns a DataFrame, so the same transform serves batch runs,
streaming micro-batches and tests.
"""

__version__ = "0.1.0"
