"""Column expressions built from Spark's built-in functions.

Everything here returns a :class:`pyspark.sql.Column`, so it runs inside
whole-stage code generation with no Python in the data path.
"""
