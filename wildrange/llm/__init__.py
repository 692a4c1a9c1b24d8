"""Preparing text for language-model training: filters, deduplication, screening and packing.

Each module holds one operation on a table of documents and, at its end, the
job that applies it to ``documents.parquet`` of a folder.
"""
