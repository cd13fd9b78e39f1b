"""Ready-to-run jobs: each takes ``(spark, base)`` where ``base`` is the folder of
source tables, and returns a DataFrame."""
