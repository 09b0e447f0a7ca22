"""Jobs over the product tables, one function per report or pipeline.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame; jobs that store results write under the session's shared folder
(``spark.checkpoint.dir``) and return what they stored, read back.
"""
