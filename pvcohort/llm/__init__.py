"""Operators that prepare text corpora for training: deduplication, filtering, mixing,
sharding, tokenisation and extraction.  Each module holds one operator and the job that
applies it to a folder of tables."""
