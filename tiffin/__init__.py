"""tiffin: food-delivery marketplace analytics on Spark.

Every analysis is a function from DataFrames to a DataFrame, written with
built-in Spark expressions so Catalyst can prune, push filters into the
Parquet scan, pre-aggregate before shuffles and pick join strategies.
"""

__version__ = "0.1.0"
