"""Operators for preparing language-model training data.

Each module holds one operator: a general function over DataFrames and a thin
query of ``(spark, root)`` that applies it to a whole table."""
