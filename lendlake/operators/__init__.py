"""Domain operators: ``DataFrame -> DataFrame`` functions."""
