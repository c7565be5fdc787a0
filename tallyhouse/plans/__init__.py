"""Reports and batch jobs, with one package per domain.

In each package, ``queries`` contains the entry points, which take a Spark session and a data
directory. The other modules implement the logic as DataFrame transformations. ``sql`` contains the
equivalent DuckDB queries that the tests use to validate the Spark results.
"""
