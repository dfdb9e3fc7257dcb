"""Named jobs over an extract folder: each takes ``(spark, folder)`` and returns a DataFrame."""
