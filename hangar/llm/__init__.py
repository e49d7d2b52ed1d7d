"""Preparation of text corpora for training: cleaning, de-duplication, filtering, mixing and packing.

Each module holds one operator on DataFrames and a function of ``(spark, data_dir)``
that applies it to a table of ``data_dir``.
"""
