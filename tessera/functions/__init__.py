"""Column expressions. Every function returns a ``pyspark.sql.Column`` built
from Spark's built-in functions, so it stays inside whole-stage codegen."""
