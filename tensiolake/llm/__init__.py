"""Jobs that prepare text, pages and vectors for training language models.

Each module holds one operator that works on DataFrames; ``jobs`` applies them to a folder
of tables (documents, pages, embeddings).
"""
