"""Preparing text for language-model training: cleaning, de-duplication,
classification and tokenizing of document tables, as Spark jobs.

Documents come as a table with an id column and a text column.  Unless an
operator says otherwise, a null text counts as empty, other columns are
ignored, and rows that repeat an id are treated alike.
"""
