"""Run SQL against the tables of a single layer or across all three."""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, count
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from alluvia.sources import catalog

# Maps layer name to table name to the query that defines the table.
Layers = Mapping[str, Mapping[str, str]]

# Match a semicolon followed only by comments. Quoted text and comments are matched to skip them.
_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""\b[rR]'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_TRAILING_SEMICOLON_PATTERN = re.compile(
    rf"({_QUOTED_PATTERN}|{_COMMENT_PATTERN})|;(?=(?>[\s;]|{_COMMENT_PATTERN})*+\Z)",
    re.DOTALL,
)


class StatementFailedError(RuntimeError):
    """A statement was rejected or failed during execution. The message gives the reason."""


@dataclass(frozen=True)
class SavedResult:
    path: str
    rows: DataFrame


@contextmanager
def staged(
    spark: SparkSession, views: Mapping[str, DataFrame]
) -> Iterator[dict[str, str]]:
    """Register DataFrames as temp views, yield their view names, and drop the views on exit.

    View names are unique, so concurrent statements do not collide.
    """
    view_names = {name: f"{name}_{uuid.uuid4().hex}" for name in views}
    try:
        for name, df in views.items():
            df.createTempView(view_names[name])
        yield view_names
    finally:
        for view in view_names.values():
            spark.catalog.dropTempView(view)


def run_query(
    spark: SparkSession,
    views: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a query that can reference each of ``views`` by name.

    ``parameters`` are bound to ``:name`` markers. The statement is wrapped in a subquery, so
    commands such as ``DROP`` or ``INSERT`` raise a syntax error instead of executing.
    """
    with staged(spark, views) as view_names:
        ctes = ", ".join(
            f"{name} AS (TABLE {view})" for name, view in view_names.items()
        )
        with_clause = f"WITH {ctes} " if ctes else ""
        body = _TRAILING_SEMICOLON_PATTERN.sub(lambda match: match[1] or "", statement)
        return spark.sql(
            f"{with_clause}(\n{body}\n)", args=dict(parameters) if parameters else None
        )


def run_statement(
    spark: SparkSession,
    views: Mapping[str, DataFrame],
    statement: str,
    output_dir: str,
    parameters: Mapping[str, Any] | None = None,
) -> SavedResult:
    """Call :func:`run_query` and save the result as Parquet in a new subdirectory of ``output_dir``.

    Duplicate column names get a numeric suffix: ``name``, ``name_2``. A failed statement leaves no
    result file.
    """
    return _save_result(
        spark, lambda: run_query(spark, views, statement, parameters), output_dir
    )


def run_across_layers(
    spark: SparkSession,
    layers: Layers,
    default_layer: str,
    statement: str,
    output_dir: str,
    parameters: Mapping[str, Any] | None = None,
) -> SavedResult:
    """Like :func:`run_statement`, but register each table as ``<layer>.<name>`` in the catalog.

    Tables in ``default_layer`` can also be referenced by their unqualified names.
    """
    if default_layer not in layers:
        raise ValueError(
            f"unknown layer {default_layer!r}; choose one of {', '.join(layers)}"
        )

    def build_result() -> DataFrame:
        with catalog.CATALOG_LOCK:
            for layer, queries in layers.items():
                catalog.publish_views(spark, layer, queries)
            default_views = {
                name: spark.table(f"{default_layer}.{name}")
                for name in layers[default_layer]
            }
            return run_query(spark, default_views, statement, parameters)

    return _save_result(spark, build_result, output_dir)


def _deduplicate_column_names(names: list[str]) -> list[str]:
    original_names = {name.lower() for name in names}
    assigned_names = {}
    for name in names:
        suffixed = (
            f"{name}_{n}"
            for n in count(2)
            if f"{name}_{n}".lower() not in original_names
        )
        unique_name = next(
            candidate
            for candidate in chain([name], suffixed)
            if candidate.lower() not in assigned_names
        )
        assigned_names[unique_name.lower()] = unique_name
    return list(assigned_names.values())


def _save_result(
    spark: SparkSession, build_result: Callable[[], DataFrame], output_dir: str
) -> SavedResult:
    path = f"{output_dir}/{uuid.uuid4().hex}"
    try:
        df = build_result()
        df = df.toDF(*_deduplicate_column_names(df.columns))
        df.write.parquet(path)
    except PySparkException as error:
        raise StatementFailedError(str(error).strip().splitlines()[0]) from error
    except Py4JJavaError as error:
        raise StatementFailedError(str(error.java_exception)) from error
    return SavedResult(path, spark.read.schema(df.schema).parquet(path))
