"""Preparation of text corpora for training language models.

Each module is one operator over whole tables: DataFrames in, DataFrames out.
``jobs`` holds the functions of ``(spark, folder)`` that apply them to the
tables ``documents``, ``embeddings`` and ``benchmark`` with production settings.
"""
