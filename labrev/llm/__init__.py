"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies them
to the corpus tables (documents, pages, conversations, embeddings, benchmark).
Nothing outside this package imports it.
"""
