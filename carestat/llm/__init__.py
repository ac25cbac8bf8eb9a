"""Preparing text corpora: finding copies, filtering, scoring, archiving and mixing documents.

Each module holds one operator on DataFrames and a job ``(spark, data_dir)`` that applies it to a
folder of tables (``documents``, ``pages``, ``labels``, ``benchmark``).
"""
