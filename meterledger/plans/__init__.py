"""End-to-end jobs taking ``(spark, source)`` and returning a DataFrame."""
