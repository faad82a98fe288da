"""Preparation of language-model training data: cleaning, deduplication, search, mixing and output as Spark jobs.

Each module holds one operator (``DataFrame -> DataFrame``) and the job
``(spark, root)`` that applies it to a whole landed table.
"""
