"""End-to-end jobs.

Every public function here takes a Spark session and a folder holding the
project's tables as ``<name>.parquet`` and returns one DataFrame. Jobs
that publish files write them under the session's shared folder (see
:mod:`lendwise.session`).

Where a job's result can be stated in SQL, the module keeps that SQL as a
constant named after what it computes, written for DuckDB over the same
tables; the tests run both and compare.
"""
