"""Register tables in the Spark catalog so any session can query them by name.

Tables are registered as views over files and store no data. With a metastore, the views persist
after the application exits.
"""

import threading
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# All threads share the catalog. Hold this lock from registering views until a query has resolved them.
CATALOG_LOCK = threading.RLock()


def quoted(name: str) -> str:
    """Quote a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_parquet_query(
    schema: StructType, path: str | None, computed: Mapping[str, str] | None = None
) -> str:
    """Build a query that selects the columns of ``schema`` from the Parquet files at ``path``.

    If ``path`` is None, the query returns no rows. ``computed`` gives SQL expressions for columns
    that cannot be read directly from the files.
    """
    if path is None:
        null_exprs = (
            f"CAST(NULL AS {c.dataType.simpleString()}) AS {quoted(c.name)}"
            for c in schema
        )
        return f"SELECT {', '.join(null_exprs)} WHERE false"
    select_exprs = (
        f"{(computed or {}).get(n, quoted(n))} AS {quoted(n)}" for n in schema.names
    )
    return f"SELECT {', '.join(select_exprs)} FROM parquet.{quoted(path)}"


def publish_views(
    spark: SparkSession, database: str, queries: Mapping[str, str]
) -> None:
    """Create or atomically replace a view in ``database`` for each named query.

    If a table already has the view's name, the call fails and leaves the table unchanged.
    """
    with CATALOG_LOCK:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        for name, query in queries.items():
            view = f"{quoted(database)}.{quoted(name)}"
            ddl_command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
            spark.sql(f"{ddl_command} VIEW {view} AS {query}")
