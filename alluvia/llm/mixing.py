"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Each document gets a deterministic sampling hash (``draw``) from its id. A source is included in
full for as many epochs as its target allows, and documents whose hash is below a threshold are
included once more. The threshold comes from a histogram of sizes bucketed by the hash's leading
bits; only the bucket containing the target is refined, until it holds a single document. A larger
budget only raises thresholds, so the mixtures for different budgets are nested.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alluvia.llm.frames import pack_row, unpack_row
from alluvia.operators.joins import skew_join
from alluvia.operators.ordered import SlicedWindow, key_total, row_position, running_sum
from alluvia.sources.scratch import checkpoint_to_parquet

_DRAW_BITS = 60
_BUCKET_BITS = 10


def _key(source_column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_column).alias("source"))


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in name order, nulls last."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    sources = checkpoint_to_parquet(sources.withColumn("is_null", F.isnull("source")))
    ranked = SlicedWindow(sources, [], ["is_null", "source"]).scan(
        sources, place=row_position()
    )
    weight = F.lit([float(w) for w in weights])[(F.col("place") - 1) % len(weights)]
    return ranked.select("source", weight.alias("weight"))


class Mixture:
    """A sampling plan that gives the number of copies of each document for one or more budgets.

    ``weights`` has the columns ``source`` and ``weight``. A budget is a multiple of the total
    ``size`` of ``docs`` and is allocated by weight. Each source is capped at ``max_epochs`` times
    its size, and any shortfall is redistributed among the others. The sampled size of a source is
    within half a document of its target.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    the weights of a source listed more than once are summed. A null size counts as 0. Rows with
    the same id, including null, have the same hash and so are included or excluded together. The
    result depends only on ``seed`` and the rows, not on row order or partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        size: Column | str,
        *,
        budgets: Sequence[float] = (1.0,),
        max_epochs: int = 1,
        seed: int = 0,
        id_column: str = "doc_id",
        source_column: str = "source",
    ):
        if not budgets or min(budgets) < 0 or max_epochs < 1:
            raise ValueError(
                "give budgets that are not negative, and at least one epoch"
            )
        self._budgets = sorted({float(budget) for budget in budgets})
        self._key = _key(source_column)
        self._draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), id_column), 64 - _DRAW_BITS
        )

        doc_sizes = pack_row(docs, key=self._key, draw=self._draw, size=size).drop(
            "row"
        )
        doc_sizes = checkpoint_to_parquet(
            doc_sizes.withColumn(
                "size", F.greatest(F.col("size").cast("long"), F.lit(0))
            )
        )
        targets = checkpoint_to_parquet(
            _compute_source_targets(doc_sizes, weights, self._budgets, max_epochs)
        )
        self._plan = checkpoint_to_parquet(
            targets.join(
                _compute_sampling_thresholds(doc_sizes, targets),
                ["key", "budget"],
                "left",
            )
            .fillna({"threshold": 0})
            .drop("missing")
        )

    def summary(self) -> DataFrame:
        """Return ``source_size``, ``target``, ``epochs`` and ``threshold`` per source and budget."""
        return self._plan.select("key.source", "*").drop("key")

    def assign(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Add each document's ``copies`` and its source's ``source_size`` and ``target``.

        ``budget`` defaults to the largest planned budget. Sources missing from the plan get zero
        copies. Other columns pass through, and empty input produces empty output.
        """
        df = self._with_copies(docs, budget)
        return unpack_row(
            df, source_size="source_size", target="target", copies="copies"
        )

    def take(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Return each row of ``docs``, unchanged, once per copy computed by :meth:`assign`."""
        exploded_copies = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
        return unpack_row(
            self._with_copies(docs, budget).select("row", exploded_copies)
        )

    def _with_copies(self, docs: DataFrame, budget: float | None) -> DataFrame:
        budget = self._budgets[-1] if budget is None else budget
        if budget not in self._budgets:
            raise ValueError(f"the mixture was planned for the budgets {self._budgets}")
        plan = self._plan.filter(F.col("budget") == budget)
        joined = skew_join(
            pack_row(docs, key=self._key, draw=self._draw), plan, "key", "left"
        )
        copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")
        return joined.withColumn("copies", F.coalesce(copies, F.lit(0)).cast("int"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budgets: list[float], max_epochs: int
) -> DataFrame:
    """Compute the target per source and budget, as full ``epochs`` plus a ``missing`` remainder.

    Uses water-filling: sources reach their cap in order of supply per unit weight. Assuming that
    only the sources before a given one are capped yields a lower bound on the allocation per unit
    weight, and the largest of these bounds is exact.
    """
    weights = weights.filter("weight > 0").groupBy(_key("source").alias("key"))
    sources = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.agg(F.sum("weight").cast("double").alias("weight")), "key", "left"
        )
        .withColumn(
            "supply", F.when(F.col("weight") > 0, F.col("source_size") * max_epochs)
        )
        .withColumn("lasts", F.col("supply") / F.col("weight"))
    )
    sources = checkpoint_to_parquet(sources)
    sources = SlicedWindow(sources, [], ["lasts", "key"]).scan(
        sources,
        dry_supply=running_sum("supply", before=True),
        dry_weight=running_sum("weight", before=True),
        all_weight=key_total("weight"),
        all_size=key_total("source_size"),
    )
    sources = sources.withColumn("budget", F.explode(F.lit(budgets)))
    lower_bound = F.expr(
        "try_divide(budget * all_size - dry_supply, all_weight - dry_weight)"
    )
    levels = sources.groupBy("budget").agg(F.max(lower_bound).alias("level"))
    target = F.coalesce(F.least("supply", F.col("level") * F.col("weight")), F.lit(0.0))
    return (
        sources.join(F.broadcast(levels), "budget")
        .select("key", "budget", "source_size", target.alias("target"))
        .withColumn(
            "epochs", F.expr("bigint(round(target)) DIV greatest(source_size, 1)")
        )
        .withColumn("missing", F.expr("bigint(round(target)) - epochs * source_size"))
    )


def _compute_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold per source and budget whose sampled size is closest to ``missing``."""
    cumulative_window = Window.partitionBy("key", "budget").orderBy("bucket")
    hash_bounds = F.min("draw").alias("low"), F.max("draw").alias("top")
    boundary = targets.filter("missing > 0").withColumn("bucket", F.lit(0).cast("long"))
    for shift in range(_DRAW_BITS, 0, -_BUCKET_BITS):
        parent_buckets = boundary.select(
            "key", "budget", "missing", F.col("bucket").alias("parent")
        )
        candidates = doc_sizes.filter("size > 0").withColumn(
            "parent", F.shiftright("draw", shift)
        )
        bucket = F.shiftright("draw", shift - _BUCKET_BITS).alias("bucket")
        boundary = checkpoint_to_parquet(
            skew_join(candidates, parent_buckets, ["key", "parent"])
            .groupBy("key", "budget", "missing", bucket)
            .agg(F.sum("size").alias("size"), *hash_bounds)
            .withColumn(
                "missing",
                F.col("missing")
                + F.col("size")
                - F.sum("size").over(cumulative_window),
            )
            .filter("missing >= 0 AND missing < size")
        )
        if boundary.filter("low < top").isEmpty():
            break
    include_boundary_doc = (2 * F.col("missing") >= F.col("size")).cast("long")
    return boundary.select(
        "key", "budget", (F.col("low") + include_boundary_doc).alias("threshold")
    )
