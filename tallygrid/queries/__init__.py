"""Predefined queries over a folder of the tables defined in :mod:`tallygrid.sources.tables`.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files or
maintain tables do so in a scratch folder and return the written data. The ``*_sql`` modules
provide equivalent DuckDB SQL to verify the results independently.
"""
