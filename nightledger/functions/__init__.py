"""Column functions composed entirely of Spark built-ins."""
