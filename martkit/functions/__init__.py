"""Column expressions. All use built-in Spark functions, except those in ``udfs``."""
