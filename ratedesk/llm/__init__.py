"""Operators that prepare large text corpora for training language models.

Each module holds one operator on DataFrames: deduplication of lines, passages
and whole documents, benchmark decontamination, toxicity and language-model
scores, personal data, source mixing, vector search, sharding, row proofs, word
choice of sources and URL verdicts. ``jobs`` binds them to the tables
``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``.
"""
