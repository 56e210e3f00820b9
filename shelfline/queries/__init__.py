"""Predefined queries over a directory of tables, each a function of (spark, data_dir) that returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir`. Each module has a companion `*_sql`
module with equivalent DuckDB SQL, and the tests check that both produce the same results.
"""
