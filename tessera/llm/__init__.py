"""Operators for preparing language-model training data with Spark.

Nothing outside this package imports it. ``jobs`` holds one function of
``(spark, tables_dir)`` per operator over the tables it is meant for.
"""
