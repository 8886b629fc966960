"""Jobs over the service's tables: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is the folder holding the input tables (``cell_records.parquet`` and
so on).  Jobs are lazy: nothing runs until the caller writes or collects the
result, except for iterative jobs (solvers and eigenvalue estimates), which
run their iterations when called and return a DataFrame over the tables they
wrote.
"""
