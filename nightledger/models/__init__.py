"""Models built on the gold-layer analyses.

Spark aggregates the data into a few hundred sufficient statistics. NumPy fits the models from those
alone, and the results are applied to the data as ordinary column expressions.
"""
