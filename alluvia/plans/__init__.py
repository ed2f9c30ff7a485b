"""Ready-to-run queries: jobs and reports configured with a shop's tables and calendar.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` must follow the layout
described in ``sources.shop``. Any writes go to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with reference implementations in DuckDB SQL, written
for readability rather than scale. The tests validate every query against its reference SQL.
"""
