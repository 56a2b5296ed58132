"""Batch jobs.

A job takes a session and a folder of sources and returns its result. Jobs that write also take an
``output_dir``, in which each has a folder of its own name. Beside a module of jobs, a ``_sql``
module states the same results independently in DuckDB's SQL, and the tests compare the two.
"""
