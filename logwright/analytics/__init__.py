"""Log analytics queries, implemented as DataFrame transformations.

An argument named ``logs`` has the staging table schema, including ``log_date``. Strings are
compared exactly and sorted by code point, and duplicate rows are counted individually.
"""
