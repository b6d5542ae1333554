"""strata: Spark-native analytics for transit, road, trip, tag, song-search and comment tables.

Every operator is a plain function from DataFrames (and parameters) to a DataFrame,
built from Spark's DataFrame, SQL, MLlib and Structured Streaming APIs.  Jobs that
read a folder of Parquet tables live in :mod:`strata.plans`; the operators they
compose live in :mod:`strata.operators`; column expressions shared by several
operators live in :mod:`strata.functions`; readers, writers and reusable stages
live in :mod:`strata.sources`; continuous versions live in :mod:`strata.streaming`.
"""

__version__ = "0.1.0"
