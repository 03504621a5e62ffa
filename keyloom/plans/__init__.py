"""Spark jobs, organized into one package per domain.

A job has up to three layers:

* a transformation that takes DataFrames and returns a DataFrame;
* a function that reads its input from a :class:`~keyloom.Store` and writes its result back;
* a *query*, a function of ``(spark, data_dir)`` that returns the result for the tables in
  ``data_dir``. A query never modifies that directory: any writes go to a scratch copy.

Each package's ``sql`` folder has DuckDB equivalents of its exact queries, used as test references.
"""
