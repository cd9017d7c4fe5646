"""Named queries over a directory of input tables.

Every query takes a Spark session and the directory containing ``<table>.parquet`` for each input table.
Queries that run a job point it at scratch paths and return its output. The ``.sql`` files next to the queries
are reference implementations in DuckDB SQL; the tests compare the results of the two.
"""
