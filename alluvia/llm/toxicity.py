"""Toxicity scoring on deobfuscated text.

After :mod:`alluvia.llm.deobfuscation` has restored a text, each of its words and their stems is
looked up in a learned lexicon. The lexicon holds the probability that a word is a toxicity marker,
given its document frequency in toxic and clean examples. Logistic regression turns the count and
rate of marker words into a score. The regression is fitted on leave-one-out signals, with each
document excluded from the lexicon, so that they match what an unseen document would produce.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alluvia.llm.characters import CharacterModel
from alluvia.llm.deobfuscation import deobfuscate, train_spelling_model, restore_texts
from alluvia.llm.frames import broadcast_model, digest
from alluvia.llm.words import Words, map_chunks, iter_chunks, group_indices, split_words
from alluvia.sources.scratch import checkpoint_to_parquet

_STEM_BYTES = (5, 7)
# Prior odds that a word is a marker, and the assumed fraction of a marker's uses that are toxic.
_MARKER_ODDS = 1 / 3000
_MARKER_PURITY = 0.97
_LEAST_LOG_ODDS = -3.0
_BINS_PER_UNIT = 32
_RIDGE = 0.05
_COUNT_CHUNK_BYTES = 1 << 22


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class Lexicon:
    features: np.ndarray
    """Word and stem hashes, sorted in ascending order."""
    log_odds: np.ndarray
    """Log-odds that each feature is a marker, followed by a default for unknown features."""
    votes: np.ndarray
    """Log-odds contributed by one clean and one toxic document that contains a feature."""

    def signals(
        self, restored_texts: pa.Array, leave_out_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return log1p of each text's marker rate per 100 words and of its distinct marker count.

        If ``leave_out_labels`` is given, each text's own contribution is subtracted first.
        """
        word_counts = _WordCounts(restored_texts)
        indices = np.searchsorted(self.features, word_counts.features)
        in_lexicon = np.append(self.features, 0)[indices] == word_counts.features
        log_odds = self.log_odds[np.where(in_lexicon, indices, -1)].max(axis=0)[
            word_counts.word
        ]
        if leave_out_labels is not None:
            log_odds -= self.votes[leave_out_labels][word_counts.text]
        marker_indices = np.flatnonzero(log_odds > _LEAST_LOG_ODDS)
        text_indices = word_counts.text[marker_indices]
        weights = _sigmoid(log_odds[marker_indices])
        distinct_markers = np.bincount(text_indices, weights, len(restored_texts))
        total_markers = np.bincount(
            text_indices,
            weights * word_counts.times[marker_indices],
            len(restored_texts),
        )
        return np.log1p(
            [100 * total_markers / np.maximum(word_counts.lengths, 1), distinct_markers]
        ).T


@dataclass(frozen=True)
class ToxicityModel:
    spelling: CharacterModel
    lexicon: Lexicon
    coefficients: np.ndarray
    """The intercept, followed by the weight of each signal."""

    def scores(self, texts: pa.Array) -> np.ndarray:
        signals = self.lexicon.signals(restore_texts(texts, self.spelling))
        return _sigmoid(
            self.coefficients[0] + (signals * self.coefficients[1:]).sum(axis=1)
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 500_000,
    lexicon_size: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train the spelling model on all ``docs`` and the classifier on those labelled 0 or 1.

    Labels are deterministically sampled down to ``max_examples`` and broadcast to avoid shuffling
    text. Other label values and null ids are ignored. Documents with identical text are
    deduplicated into one example, which is toxic if any of them is. The model keeps the
    ``lexicon_size`` most likely markers. Unless both classes are present, it gives every text the
    same score.
    """
    spelling_model = train_spelling_model(docs, text_column=text_column)
    texts_df = docs.select(
        F.col(id_column).alias("doc"), F.col(text_column).alias("text")
    )
    sampled_labels_df = (
        labels.filter(F.col(label_column).cast("int").isin(0, 1))
        .groupBy(F.col(id_column).cast(texts_df.schema["doc"].dataType).alias("doc"))
        .agg(F.max(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc"), "doc")
        .limit(max_examples)
    )
    deduped_labels_df = (
        texts_df.join(F.broadcast(sampled_labels_df), "doc")
        .groupBy(digest("text").alias("key"))
        .agg(F.min("doc").alias("doc"), F.max("label").alias("label"))
        .drop("key")
    )
    examples_df = deobfuscate(
        texts_df.join(F.broadcast(checkpoint_to_parquet(deduped_labels_df)), "doc"),
        spelling_model,
    )
    examples_df = checkpoint_to_parquet(examples_df.select("restored", "label"))
    lexicon = _train_lexicon(examples_df, lexicon_size)
    return ToxicityModel(spelling_model, lexicon, _calibrate(examples_df, lexicon))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column to ``docs``: the probability, from 0 to 1, that the text is toxic.

    Null or empty text scores the same as text with no marker words. The score depends only on the
    text, so duplicate rows get equal scores. Other columns pass through, and empty input returns
    no rows.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_chunks(
            lambda chunk: pa.array(model_broadcast.value.scores(chunk)), texts
        )

    return docs.withColumn("score", score(F.make_valid_utf8(text_column)))


class _WordCounts:
    """Term frequency (``times``) per (``text``, ``word``) pair, and each word's ``features``."""

    def __init__(self, restored_texts: pa.Array):
        words = split_words(restored_texts)
        vocab, word_indices = words.vocabulary()
        pairs, self.times = np.unique(
            group_indices(words.counts) << 32 | word_indices, return_counts=True
        )
        self.text = pairs >> 32
        self.word = pairs & 0xFFFFFFFF
        self.lengths = words.counts

        vocab_words = split_words(vocab)
        feature_rows = [vocab_words.hashes()]
        for stem_length in _STEM_BYTES:
            stem_ends = np.minimum(vocab_words.ends, vocab_words.starts + stem_length)
            stem_hashes = Words(
                vocab_words.data, vocab_words.starts, stem_ends, vocab_words.counts
            ).hashes()
            feature_rows.append(
                np.where(stem_ends - vocab_words.starts == stem_length, ~stem_hashes, 0)
            )
        self.features = np.array(feature_rows).view(np.int64)


def _train_lexicon(examples_df: DataFrame, lexicon_size: int) -> Lexicon:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunks(batch["restored"], _COUNT_CHUNK_BYTES)
        )
        for chunk in chunks:
            counts = [
                _count_features_by_label(chunk[row_slice])
                for row_slice in iter_chunks(chunk["restored"])
            ]
            sums = pa.concat_tables(counts).group_by("feature", use_threads=False)
            sums = sums.aggregate([("clean", "sum"), ("toxic", "sum")])
            yield from sums.select(["feature", "clean_sum", "toxic_sum"]).to_batches()

    counts_df = checkpoint_to_parquet(
        examples_df.mapInArrow(
            count_features, "feature long, clean_sum long, toxic_sum long"
        )
        .groupBy("feature")
        .agg(F.sum("clean_sum").alias("clean"), F.sum("toxic_sum").alias("toxic"))
    )
    clean_total, toxic_total = (
        total or 0 for total in counts_df.agg(F.sum("clean"), F.sum("toxic")).first()
    )
    base_rates = np.array([clean_total + 1, toxic_total + 1]) / (
        clean_total + toxic_total + 2
    )
    log_likelihood_ratios = np.log(
        [1 - _MARKER_PURITY, _MARKER_PURITY] / base_rates
    ) * (base_rates[1] < _MARKER_PURITY)

    clean_weight, toxic_weight, prior = *log_likelihood_ratios.tolist(), float(
        np.log(_MARKER_ODDS)
    )
    log_odds = prior + clean_weight * F.col("clean") + toxic_weight * F.col("toxic")
    markers = (
        counts_df.filter("toxic > 0")
        .select("feature", log_odds.alias("log_odds"))
        .filter(F.col("log_odds") - clean_weight > _LEAST_LOG_ODDS)
        .orderBy(F.desc("log_odds"), "feature")
        .limit(lexicon_size)
        .toArrow()
        .sort_by("feature")
    )
    log_odds = np.append(markers["log_odds"].to_numpy(), -np.inf)
    return Lexicon(markers["feature"].to_numpy(), log_odds, log_likelihood_ratios)


def _count_features_by_label(examples: pa.RecordBatch) -> pa.Table:
    word_counts = _WordCounts(examples["restored"])
    features_per_word, vocab_size = word_counts.features.shape
    word_label_keys = (
        2 * word_counts.word + examples["label"].to_numpy()[word_counts.text]
    )
    clean, toxic = np.tile(
        np.bincount(word_label_keys, minlength=2 * vocab_size).reshape(-1, 2).T,
        features_per_word,
    )
    features = word_counts.features.ravel()
    return pa.table({"feature": features, "clean": clean, "toxic": toxic}).filter(
        features != 0
    )


def _calibrate(examples_df: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Fit a logistic regression on a histogram of the signals, which log scaling keeps small."""
    lexicon_broadcast = broadcast_model(examples_df.sparkSession, lexicon)

    def bin_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_chunks(batch["restored"]):
                labels = batch["label"][row_slice]
                signals = lexicon_broadcast.value.signals(
                    batch["restored"][row_slice], labels.to_numpy()
                )
                rate_bins, count_bins = (
                    np.rint(signals.T * _BINS_PER_UNIT) / _BINS_PER_UNIT
                )
                yield pa.record_batch(
                    {"rate": rate_bins, "number": count_bins, "label": labels}
                )

    signals_df = examples_df.mapInArrow(
        bin_signals, "rate double, number double, label int"
    )
    histogram = np.array(
        sorted(signals_df.groupBy(signals_df.columns).count().collect())
    ).reshape(-1, 4)
    inputs = np.insert(histogram[:, :2], 0, 1, axis=1)
    labels = histogram[:, 2]
    counts = histogram[:, 3]
    coefficients = np.zeros(3)
    for _ in range(50):
        fitted = _sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (counts * (labels - fitted)) - _RIDGE * coefficients
        hessian = inputs.T * (
            counts * fitted * (1 - fitted)
        ) @ inputs + _RIDGE * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1, np.abs(step).max() / 2)
    return coefficients
