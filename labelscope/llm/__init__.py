"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator in general form and a job that applies it to
the standard tables (``documents``, ``pages``, ``labels``, ``embeddings``).
"""
