"""Enrich tables of places with the observations recorded around them, on Spark.

The package reads hotel lists (CSV) and weather readings (Parquet), cleans and
geocodes hotel coordinates against a gazetteer table, assigns geohash cells,
joins places to readings by cell or by distance, and writes daily averages.
Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions; see ``geoenrich.jobs`` for runnable jobs over a table folder.
"""

__version__ = "0.1.0"
