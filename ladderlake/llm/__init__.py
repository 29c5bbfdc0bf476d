"""Jobs that prepare text for training language models: filters, deduplication, mixing, packing.

Each module holds one operator. Operators take DataFrames and column names and return DataFrames;
the query functions beside them take ``(spark, root)`` and apply an operator to a whole table.
"""
