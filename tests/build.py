"""Test helpers for building small inputs, injecting failures and inspecting query execution."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alluvia.model import CHANGE_BATCHES, Entity

NOON = datetime(2024, 3, 31, 12)


def make_df(
    spark: SparkSession, schema: StructType | str, *rows: tuple | dict
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Omitted columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def make_record(
    seq: int | None, event: str, entity: Entity, key: str, **attributes
) -> dict:
    """Build a change record. Attributes are plain values or dicts with DynamoDB type tags."""

    def to_attribute_value(value) -> dict:
        if isinstance(value, dict):
            return value
        return {"S": value} if isinstance(value, str) else {"N": str(value)}

    keys = {entity.key_attribute: {"S": key}}
    image = keys | {
        name: to_attribute_value(value) for name, value in attributes.items()
    }
    return {
        "seq": seq,
        "eventName": event,
        "eventSourceARN": f"src:table/shop-{entity.name}/stream/1",
        "dynamodb": (
            {"Keys": keys} if event == "REMOVE" else {"Keys": keys, "NewImage": image}
        ),
    }


def make_batch(batch_id: int, *records: dict, at: datetime = NOON) -> dict:
    return {
        "batch_id": batch_id,
        "received_at": at,
        "payload": json.dumps({"Records": records}),
    }


def batches(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, CHANGE_BATCHES, make_batch(1, *records))


def changes(spark: SparkSession, entity: Entity, *rows: dict) -> DataFrame:
    return make_df(spark, entity.log_schema, *rows)


@contextmanager
def failing(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function to fail on call number ``call`` and assert that the block raises the error.

    The failing call raises before the original function runs.
    """
    original, calls = getattr(owner, name), []

    def fail_once(*args, **kwargs):
        calls.append(args)
        if len(calls) == call:
            raise ConnectionError("lost on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="lost on purpose"
    ):
        patch.setattr(owner, name, fail_once)
        yield


def list_data_files(data_dir: Path | str) -> list[Path]:
    return sorted(Path(str(data_dir).removeprefix("file:")).rglob("*.parquet"))


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def files_opened(rows: DataFrame) -> int:
    """Count the files selected after pruning. The DataFrame must have a single scan."""
    scan = rows._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.selectedPartitions().totalNumberOfFiles()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of input records across its stages."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def count_rows_scanned(rows: DataFrame) -> int:
    """Count the rows the file scan outputs before filtering. The plan must have no shuffles."""
    rows.collect()
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.longMetric("numOutputRows").value()
