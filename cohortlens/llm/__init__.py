"""Operators that turn raw web text into a training corpus.

Each module holds one operator on DataFrames and the job that applies it to a
folder of tables: ``url_filter``, ``licenses``, ``quality_rules``,
``near_dedup``, ``sharding``, ``decontamination``, ``html_extract``,
``line_dedup``, ``bpe`` and ``quality_classifier``.  ``hashing`` and
``statistics`` hold the array code that several of them share.
"""
