"""Predefined queries over a data directory, each a function taking ``(spark, data_dir)``.

See ``tillhouse.sources.tables`` for the input tables. Monetary totals are returned as doubles. Queries
that write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a matching ``*_sql`` module with equivalent DuckDB SQL,
used to validate the results independently.
"""
