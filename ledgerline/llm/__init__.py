"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface, and beside it the report that applies
the operator to a folder of tables.  Operators take and return DataFrames; nothing that grows
with the corpus passes through the driver.
"""
