"""Cross-document line deduplication, backed by an LSM-style index of sorted runs of line hashes.

The index is updated incrementally, so earlier batches are never reread. Each batch is merge-joined
with the existing runs, entries that cannot change the result are dropped, and the rest are written
as a new run. When a level has enough runs they are compacted into one run at the next level, which
keeps the run count logarithmic. All runs share the same bucketing, so Spark can join against them
without shuffling them.
"""

import json
import re
import string
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from alluvia.functions.text import null_to_empty
from alluvia.llm.frames import WHITE_SPACE, pack_row, digest, unpack_row
from alluvia.operators.joins import skew_join
from alluvia.session import get_shuffle_partitions
from alluvia.sources import files
from alluvia.sources.buckets import read_bucketed, write_bucketed
from alluvia.sources.scratch import new_scratch_path, checkpoint_to_parquet

_INDEX_SCHEMA = (
    StructType()
    .add("key", BinaryType())
    .add("holders", LongType())
    .add("keeper", LongType())
)
_RUN_NAME_PATTERN = re.compile(r"level-(\d+)-batches-(\d+)-(\d+)-write-\d+")


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings that determine which lines are removed as duplicates.

    A line's key is the line with surrounding whitespace trimmed and A-Z lowercased. A key of at
    least ``min_length`` characters that appears in at least ``min_documents`` documents is kept
    only in the document with the highest id, which retains all of its occurrences.
    """

    min_length: int = 20
    min_documents: int = 3
    id_column: str = "doc_id"
    text_column: str = "text"


@dataclass(frozen=True)
class IndexRun:
    """A directory containing the line hashes of batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    name: str


class LineIndex:
    """A persistent index of the lines in all batches added so far. Supports one writer at a time.

    Ids must be integers, and each document must belong to a single batch. Rows that share an id
    count as one document. Rows with a null id are not indexed and lose no lines. A level is
    compacted once it has ``fanout`` runs. ``rule`` and the number of ``buckets`` are fixed when
    the index is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        rule: LineDedupConfig = LineDedupConfig(),
        *,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = index_dir
        self._rule = rule
        self._fanout = fanout
        path = f"{index_dir}/settings.json"
        if not files.exists(spark, path):
            settings = {
                "rule": asdict(rule),
                "buckets": buckets or get_shuffle_partitions(spark),
            }
            files.create_text(spark, path, json.dumps(settings))
        settings = json.loads(files.read_text(spark, path))
        if settings["rule"] != asdict(rule):
            raise ValueError(
                f"{index_dir} was built with another rule: {settings['rule']}"
            )
        self._buckets = settings["buckets"]

    def runs(self) -> list[IndexRun]:
        """Return the committed runs that have not been superseded by compaction, oldest first."""
        matches = map(
            _RUN_NAME_PATTERN.fullmatch, files.list_names(self._spark, self._folder)
        )
        all_runs = [
            IndexRun(*map(int, match.groups()), match[0]) for match in matches if match
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.last)):
            is_new = not active_runs or run.first > active_runs[-1].last
            if is_new and files.exists(
                self._spark, f"{self._folder}/{run.name}/_SUCCESS"
            ):
                active_runs.append(run)
        return active_runs

    def add(self, docs: DataFrame, batch_id: int) -> None:
        """Add a batch to the index. Batch ids must increase, so replaying a batch is idempotent."""
        self._add(_explode_keyed_lines(docs, self._rule), batch_id)

    def strip(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` without the lines that are duplicated across the indexed batches.

        Adds ``n_lines`` (counted before removal) and ``n_dropped``. Null or empty text counts as
        one empty line and is left unchanged. Duplicate rows are preserved, other columns pass
        through, and empty input produces empty output.
        """
        return self._strip(docs, _explode_keyed_lines(docs, self._rule))

    def load(self, docs: DataFrame, batches: int = 4) -> DataFrame:
        """Index a whole corpus in ``batches`` id ranges and return it with duplicate lines removed.

        The highest ids are indexed first, since their lines are the ones retained.
        """
        lines = checkpoint_to_parquet(_explode_keyed_lines(docs, self._rule))
        percentiles = [i / batches for i in range(batches)]
        range_starts = (
            lines.agg(F.percentile_approx("doc", percentiles)).first()[0] or []
        )
        next_batch_id = max((run.last + 1 for run in self.runs()), default=0)
        bounds = [None, *sorted(set(range_starts[1:]), reverse=True), None]
        for batch_id, (stop, start) in enumerate(pairwise(bounds), next_batch_id):
            batch_lines = (
                lines if start is None else lines.filter(F.col("doc") >= start)
            )
            self._add(
                (
                    batch_lines
                    if stop is None
                    else batch_lines.filter(F.col("doc") < stop)
                ),
                batch_id,
            )
        return self._strip(docs, lines)

    def _add(self, lines: DataFrame, batch_id: int) -> None:
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            doc_count = F.count_distinct("doc").alias("holders")
            entries = lines.groupBy("key").agg(doc_count, F.max("doc").alias("keeper"))
            for run in runs:
                known_duplicates = (
                    self._repeated(self._read(run))
                    .toDF("known", "kept_in")
                    .hint("merge")
                )
                is_redundant = (F.col("key") == F.col("known")) & (
                    F.col("keeper") <= F.col("kept_in")
                )
                entries = entries.join(known_duplicates, is_redundant, "left_anti")
            self._write(entries, 0, batch_id, batch_id)
        self._compact()

    def _compact(self) -> None:
        level = 0
        while runs := [run for run in self.runs() if run.level >= level]:
            level_runs = [run for run in runs if run.level == level]
            if len(level_runs) >= self._fanout:
                self._write(
                    self._merged(level_runs),
                    level + 1,
                    level_runs[0].first,
                    level_runs[-1].last,
                )
            level += 1

    def _strip(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        dropped_positions = (
            skew_join(lines, self._repeated(self._merged(self.runs())), "key")
            .filter("doc != keeper")
            .groupBy("doc", "version")
            .agg(F.collect_set("place").alias("dropped"))
        )
        df = _with_doc_version(docs, self._rule).join(
            checkpoint_to_parquet(dropped_positions), ["doc", "version"], "left"
        )
        df = df.withColumn("lines", _split_lines())
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
        )
        deduped_text = F.array_join(
            F.transform(kept_positions, lambda pos: F.col("lines")[pos]), "\n"
        )
        text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(deduped_text)
        return unpack_row(
            df.withColumn("row", F.col("row").withField(self._rule.text_column, text)),
            n_lines=F.size("lines").cast("long"),
            n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
        )

    def _repeated(self, entries: DataFrame) -> DataFrame:
        return entries.filter(F.col("holders") >= self._rule.min_documents).drop(
            "holders"
        )

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        entries = reduce(
            DataFrame.union,
            map(self._read, runs),
            files.no_rows(self._spark, _INDEX_SCHEMA),
        )
        agg_exprs = F.sum("holders").alias("holders"), F.max("keeper").alias("keeper")
        return entries.groupBy("key").agg(*agg_exprs)

    def _read(self, run: IndexRun) -> DataFrame:
        run_dir = f"{self._folder}/{run.name}"
        return read_bucketed(
            self._spark, _INDEX_SCHEMA, run_dir, ["key"], self._buckets
        )

    def _write(
        self, entries: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        # Number each write so it never collides with partial output from a failed one.
        write_id = len(files.list_names(self._spark, self._folder))
        run_dir = f"{self._folder}/level-{level}-batches-{first_batch}-{last_batch}-write-{write_id}"
        write_bucketed(entries, run_dir, ["key"], self._buckets)


def remove_repeated_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines with :meth:`LineIndex.load` on a new index in the shared scratch directory."""
    spark = docs.sparkSession
    return LineIndex(spark, new_scratch_path(spark, "lines"), rule).load(docs)


def _with_doc_version(docs: DataFrame, rule: LineDedupConfig) -> DataFrame:
    """Pack each row with ``doc``, ``text`` and a ``version`` hash that disambiguates duplicate ids."""
    doc_id = F.col(rule.id_column).cast("long")
    text_column = rule.text_column
    return pack_row(docs, doc=doc_id, text=text_column, version=F.xxhash64(text_column))


def _split_lines() -> Column:
    return F.split(null_to_empty("text"), "\n")


def _explode_keyed_lines(docs: DataFrame, rule: LineDedupConfig) -> DataFrame:
    line = F.col("line")
    # lower() is much faster than translate() but also changes letters outside A-Z,
    # so use it only for pure ASCII lines.
    lowercased = F.when(
        F.octet_length(line) == F.length(line), F.lower(line)
    ).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
    return (
        _with_doc_version(docs, rule)
        .filter(F.col("doc").isNotNull())
        .select("doc", "version", F.posexplode(_split_lines()).alias("place", "line"))
        .withColumn("line", F.btrim(line, F.lit(WHITE_SPACE)))
        .filter(F.length(line) >= rule.min_length)
        .select("doc", "version", "place", digest(lowercased).alias("key"))
    )
