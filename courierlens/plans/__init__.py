"""The reporting jobs.

Each report comes in two forms: a transform over DataFrames (``<report>(...)``)
and a job that reads the sources below a root folder (``build_<report>(spark, root)``).
Where an independent DuckDB statement can state the result, the module keeps it
beside the code as ``<REPORT>_SQL``; the tests compare the two.
"""
