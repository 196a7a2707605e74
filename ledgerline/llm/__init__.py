"""Operators that prepare text for training language models.

Each module holds one operator over ordinary DataFrames (documents, pages,
conversations) and says in its docstring what it returns for nulls, empty and
very long texts, ties, repeated rows and empty tables. Work on a text runs in
Arrow batches inside Spark tasks; Spark partitions, shuffles and retries it.
``queries`` applies the operators to the tables of a data folder.
"""
