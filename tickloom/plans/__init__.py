"""Named queries over a market data directory, each a function of ``(spark, data_dir)``.

Queries only connect tables to operators and jobs. Any output is written to a new directory under
``spark.checkpoint.dir``. Each ``<topic>_sql`` module is a reference implementation of ``<topic>`` in
plain DuckDB SQL, not designed to scale; the tests compare their results.
"""
