"""Training-corpus operators: selection, cleaning, mixing and tokenised output of documents.

Every operator takes DataFrames and returns a DataFrame.  Modules hold one operator each;
the query functions beside them take ``(spark, tables_dir)`` and read the tables they need.
"""
