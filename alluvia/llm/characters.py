"""Character n-gram models of words, trained on a full corpus with hash tables sized to match.

Each character is encoded as a 12-bit symbol, with 0 marking a word boundary. A symbol's history is
the preceding symbols in its word, packed into one integer with the most recent in the lowest bits.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alluvia.llm.words import GOLDEN_RATIO_64, iter_chunks, code_points
from alluvia.sources.scratch import checkpoint_to_parquet

# The tables are broadcast, and every Python worker holds a copy.
MAX_TABLE_BYTES = 1 << 27

_SYMBOL_BITS = 12
# Smoothing weight of the next lower-order estimate, as a pseudocount.
_PRIOR_WEIGHT = 8
_UNSEEN_PROBABILITY = 1 / 256
# Limits each n-gram's hash collision probability to 1 / _CELLS_PER_GRAM.
_CELLS_PER_GRAM = 16
_TASK_GRAMS = 1 << 19

WordCounter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

logger = logging.getLogger(__name__)


def to_symbols(codes: np.ndarray) -> np.ndarray:
    """Encode code points as symbols, mapping spaces to the word boundary symbol."""
    return np.where(codes == ord(" "), 0, codes % ((1 << _SYMBOL_BITS) - 1) + 1).astype(
        np.uint64
    )


def _last_symbols(packed: np.ndarray, count: int) -> np.ndarray:
    return packed & np.uint64((1 << _SYMBOL_BITS * count) - 1)


def _keys(packed: np.ndarray, length: int) -> np.ndarray:
    """Return a unique key for each n-gram formed by the last ``length`` symbols."""
    return _last_symbols(packed, length) + np.uint64(length + 1 << 60)


def _hash_to_cells(keys: np.ndarray, bits: int) -> np.ndarray:
    """Hash n-gram keys to cell indices in the count table."""
    keys = keys * GOLDEN_RATIO_64
    return ((keys ^ keys >> 32) * GOLDEN_RATIO_64 >> (64 - bits)).view(np.int64)


def _build_histories(symbols: np.ndarray, order: int) -> np.ndarray:
    histories = np.zeros_like(symbols)
    in_word = symbols[:-1] != 0
    for _ in range(order - 1):
        histories[1:] = (histories[:-1] << _SYMBOL_BITS | symbols[:-1]) * in_word
    return histories


@dataclass(frozen=True)
class CharacterModel:
    """One model per column of ``counts``, each interpolating all orders up to ``order``."""

    counts: np.ndarray
    order: int

    def following(self, histories: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the updated histories after consuming ``symbols``."""
        return _last_symbols(histories << _SYMBOL_BITS | symbols, self.order - 1) * (
            symbols != 0
        )

    def log_probabilities(
        self, histories: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return log P(symbol | history), with one row per symbol and one column per model."""
        bits = len(self.counts).bit_length() - 1
        ngrams = histories << _SYMBOL_BITS | symbols
        estimate = np.float32(_UNSEEN_PROBABILITY)
        for length in range(self.order):
            history_counts = self.counts.take(
                _hash_to_cells(_keys(histories, length), bits), axis=0
            )
            ngram_counts = self.counts.take(
                _hash_to_cells(_keys(ngrams, length + 1), bits), axis=0
            )
            ngram_counts = np.minimum(ngram_counts, history_counts)
            estimate = (ngram_counts + _PRIOR_WEIGHT * estimate) / (
                history_counts + _PRIOR_WEIGHT
            )
        return np.log(np.maximum(estimate, np.finfo(np.float32).tiny))

    def along(self, codes: np.ndarray) -> np.ndarray:
        """Return :meth:`log_probabilities` for each character of space-terminated words."""
        symbols = to_symbols(codes)
        return self.log_probabilities(_build_histories(symbols, self.order), symbols)

    def endings(self, codes: np.ndarray) -> np.ndarray:
        """Return end-of-word log probabilities, i.e. :meth:`along` restricted to the spaces."""
        symbols = to_symbols(codes)
        is_boundary = symbols == 0
        return self.log_probabilities(
            _build_histories(symbols, self.order)[is_boundary], symbols[is_boundary]
        )


def train_character_model(
    texts_df: DataFrame,
    num_models: int,
    count_words: WordCounter,
    *,
    order: int,
    bits: int,
    max_bytes: int = MAX_TABLE_BYTES,
) -> CharacterModel:
    """Train n-gram models from rows of ``text`` and a zero-based ``model`` index.

    ``count_words`` returns the distinct words in a batch of texts and their frequencies. Each model
    is a hash table with at least ``2 ** bits`` cells. The tables grow to suit the model with the
    most distinct n-grams, up to a combined ``max_bytes``. If that limit is too low, all n-grams are
    still counted, but hash collisions increase and a warning is logged. ``order`` must be 1 to 5.
    """
    if not 1 <= order <= 5:
        raise ValueError("order must be from 1 to 5")

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for batch in batches:
            model_ids = batch["model"].to_numpy()
            for model_id in np.unique(model_ids).tolist():
                model_texts = batch["text"].filter(model_ids == model_id)
                for chunk in iter_chunks(model_texts):
                    buffer.append(
                        _count_highest_order_ngrams(
                            model_id, *count_words(model_texts[chunk]), order
                        )
                    )
                    num_buffered += len(buffer[-1])
                    if num_buffered >= _TASK_GRAMS:
                        yield from _count_all_ngrams(buffer, order)
                        buffer, num_buffered = [], 0
        if num_buffered:
            yield from _count_all_ngrams(buffer, order)

    ngrams_df = checkpoint_to_parquet(
        texts_df.select("model", F.make_valid_utf8("text").alias("text"))
        .mapInArrow(count_partition_ngrams, "model int, key long, count long")
        .groupBy("model", "key")
        .agg(F.sum("count").alias("count"))
    )
    num_ngrams = ngrams_df.groupBy("model").count().agg(F.max("count")).first()[0] or 0
    bits = _choose_table_bits(bits, num_ngrams, num_models, max_bytes)

    @F.arrow_udf("long")
    def hash_keys(keys: pa.Array) -> pa.Array:
        return pa.array(_hash_to_cells(keys.to_numpy().view(np.uint64), bits))

    grouped_by_cell = ngrams_df.withColumn("cell", hash_keys("key")).groupBy(
        "model", "cell"
    )
    counts = np.zeros((1 << bits, num_models), np.float32)
    for batch in (
        grouped_by_cell.agg(F.sum("count").cast("float")).toArrow().to_batches()
    ):
        model_ids, cells, cell_counts = (column.to_numpy() for column in batch.columns)
        counts[cells, model_ids] = cell_counts
    return CharacterModel(counts, order)


def _choose_table_bits(
    bits: int, num_ngrams: int, num_models: int, max_bytes: int
) -> int:
    while 1 << bits < num_ngrams * _CELLS_PER_GRAM:
        if 4 * num_models << (bits + 1) > max_bytes:
            message = (
                "%d n-grams share %d cells, which blurs their counts; the bound is %d B"
            )
            logger.warning(message, num_ngrams, 1 << bits, max_bytes)
            break
        bits += 1
    return bits


def _sum_counts(
    model_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    table = pa.table({"model": model_ids, "key": keys.view(np.int64), "count": counts})
    sums = table.group_by(["model", "key"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return sums.select(["model", "key", "count_sum"]).rename_columns(table.column_names)


def _to_numpy_columns(
    ngram_counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    model_ids, keys, counts = (column.to_numpy() for column in ngram_counts.columns)
    return model_ids, keys.view(np.uint64), counts


def _count_highest_order_ngrams(
    model_id: int, words: pa.Array, word_counts: np.ndarray, order: int
) -> pa.Table:
    codes, lengths = code_points(words)
    symbols = to_symbols(codes)
    ngrams = _build_histories(symbols, order) << _SYMBOL_BITS | symbols
    return _sum_counts(
        np.full(len(ngrams), model_id, np.int32),
        ngrams,
        np.repeat(word_counts, lengths),
    )


def _count_all_ngrams(
    highest_order_counts: list[pa.Table], order: int
) -> Iterator[pa.RecordBatch]:
    """Derive n-gram counts for every order from the highest-order counts."""
    model_ids, ngrams, counts = _to_numpy_columns(
        _sum_counts(*_to_numpy_columns(pa.concat_tables(highest_order_counts)))
    )
    for length in range(order + 1):
        yield from _sum_counts(model_ids, _keys(ngrams, length), counts).to_batches()
    # Start-of-word histories are not a suffix of any n-gram, so count one per word ending.
    is_boundary = _last_symbols(ngrams, 1) == 0
    for length in range(2, order):
        yield from _sum_counts(
            model_ids[is_boundary],
            _keys(0 * ngrams[is_boundary], length),
            counts[is_boundary],
        ).to_batches()
