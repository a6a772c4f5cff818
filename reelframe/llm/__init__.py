"""Operators that prepare a text corpus for training a language model.

Each module holds one operator: a general ``DataFrame -> DataFrame`` function
with its parameters as arguments, and one job of ``(spark, data_dir)`` that
applies it to a whole table.  Nothing outside this package imports it.
"""
