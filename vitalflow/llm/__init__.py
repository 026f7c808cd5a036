"""Preparing text corpora for model training: filtering, deduplication, scoring, tokenizing and packing.

Every operator takes a DataFrame of documents and names the columns it reads;
``queries`` applies each one to a folder of Parquet tables.
"""
