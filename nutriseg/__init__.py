"""nutriseg: segment wide product tables and count words with Spark.

The library loads delimited product exports into keyed tables, turns the
nutrient columns into clean, scaled feature arrays, clusters products with
k-means, scores clusterings by silhouette, stores models and labels, and
tokenizes text for word-frequency reports. Every operator is a function over
Spark DataFrames; the heavy work runs as Spark SQL and MLlib jobs.
"""

__version__ = "0.1.0"
