"""Operators that turn a raw text corpus into training data.

Each module holds one operator: quality rules, language identification, near-duplicate
removal, source mixing, token counts, sequence packing, token-id files, sharding, license
scans, exact vector search, hard-negative mining, removal of repeated passages and ranked
lexical search.  ``jobs`` applies each to the standard tables.  Nothing else in
the library imports this package.

Python code runs on the executors, so they must be able to import this package
(``spark-submit --py-files`` or an installed wheel).
"""
