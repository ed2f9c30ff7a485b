"""Language identification that models each document as a mixture of languages.

A character n-gram model per language gives the likelihood of each word. Expectation-maximisation
(EM) then estimates each language's share of a document's words. Adding languages always improves
the fit, so the top-k languages are refitted for increasing k and compared by likelihood, with a
penalty per language. An extra component with a uniform character distribution accounts for words in
scripts not seen during training.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alluvia.llm.characters import (
    MAX_TABLE_BYTES,
    CharacterModel,
    train_character_model,
)
from alluvia.llm.frames import pack_row, broadcast_model, unpack_row
from alluvia.llm.words import (
    CHUNK_BYTES,
    NOT_ALPHABETIC,
    is_letter,
    map_chunks,
    code_points,
    to_list_array,
    group_offsets,
    group_indices,
    split_words,
)

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
_UNKNOWN_SCRIPT_LOG_PROBABILITY = -7.0
# Cap each word's evidence against a language so a single name or code cannot decide the result.
_MAX_WORD_EVIDENCE = 10.0
_MAX_EM_ITERATIONS = 30
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    characters: CharacterModel


def train_language_model(
    docs: DataFrame,
    *,
    order: int = 4,
    table_bits: int = 18,
    max_table_bytes: int = MAX_TABLE_BYTES,
    max_languages: int = 256,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a character n-gram model per language on the rows with a non-null label.

    The model uses at least ``4 * 2 ** table_bits`` bytes per language and is broadcast, so more
    than ``max_languages`` labels raise an error. It grows with the corpus up to ``max_table_bytes``.
    """
    labelled = docs.select(F.col(label_column).cast("string"), text_column).toDF(
        "label", "text"
    )
    labelled = labelled.filter(F.col("label").isNotNull())
    languages = sorted(
        row[0] for row in labelled.select("label").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"{label_column} holds more than {max_languages} languages")
    lang_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("label")) - 1
    )
    char_model = train_character_model(
        labelled.withColumn("model", lang_idx),
        len(languages),
        _count_words,
        order=order,
        bits=table_bits,
        max_bytes=max_table_bytes,
    )
    return LanguageModel(languages, char_model)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    penalty: float = 20.0,
    text_column: str = "text",
) -> DataFrame:
    """Add ``languages`` with their shares, the top language as ``lang_pred``, and a ``score``.

    The score is the largest share times the probability that the most likely single language is
    among those selected. Each additional language must improve the log-likelihood by ``penalty``
    on top of the Bayesian information criterion penalty.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Texts in an unknown script get the closest known language with score 0. Ties are
    broken by language name. Predictions depend only on the text, so duplicate rows get identical
    results. Other columns pass through, and empty input produces empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    chunk_bytes = CHUNK_BYTES * 8 // max(len(model.languages), 8)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(
            lambda chunk: _predict_languages(chunk, model_broadcast.value, penalty),
            texts,
            chunk_bytes,
        )

    predictions = pack_row(docs, found=predict_udf(F.make_valid_utf8(text_column)))
    return unpack_row(
        predictions,
        **{name: f"found.{name}" for name in ("lang_pred", "score", "languages")},
    )


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Return the input rows identified as a known language with at least ``min_score``."""
    predictions = identify_languages(pack_row(docs, text=text_column), model)
    return unpack_row(
        predictions.filter(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        )
    )


def _count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    vocab, word_ids = split_words(pc.utf8_lower(texts), NOT_ALPHABETIC).vocabulary()
    return vocab, np.bincount(word_ids, minlength=len(vocab))


def _word_log_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-likelihoods by component and word, and the word count of each text.

    Log-likelihoods are relative to each word's best component.
    """
    words = split_words(pc.utf8_lower(texts), NOT_ALPHABETIC)
    vocab, word_ids = words.vocabulary()
    codes, lengths = code_points(vocab)
    offsets = group_offsets(lengths)[:-1]
    lang_loglik = np.add.reduceat(model.characters.along(codes), offsets).T
    loglik = np.vstack(
        [lang_loglik, lengths * _UNKNOWN_SCRIPT_LOG_PROBABILITY], dtype=np.float32
    )
    loglik = np.maximum(loglik - loglik.max(axis=0), -_MAX_WORD_EVIDENCE)
    is_valid = np.logical_or.reduceat(is_letter(codes), offsets)[word_ids] & bool(
        model.languages
    )
    word_counts = np.bincount(
        group_indices(words.counts)[is_valid], minlength=len(texts)
    )
    return loglik.take(word_ids[is_valid], axis=1), word_counts


def _fit_mixture_weights(
    likelihoods: np.ndarray, word_counts: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's mixture weights with EM and return them with their log-likelihood.

    Weights initialised to 0 stay at 0. Each text converges independently of the rest of the batch.
    """
    weights = (weights / weights.sum(axis=0)).astype(np.float32)
    active = np.arange(len(word_counts))
    active_likelihoods = likelihoods
    counts = word_counts
    for _ in range(_MAX_EM_ITERATIONS):
        responsibilities = (
            np.repeat(weights[:, active], counts, axis=1) * active_likelihoods
        )
        responsibilities /= responsibilities.sum(axis=0)
        new_weights = (
            np.add.reduceat(responsibilities, group_offsets(counts)[:-1], axis=1)
            / counts
        )
        unconverged = np.abs(new_weights - weights[:, active]).max(axis=0) > _TOLERANCE
        weights[:, active] = new_weights
        if not unconverged.any():
            break
        if not unconverged.all():
            active_likelihoods = active_likelihoods.compress(
                np.repeat(unconverged, counts), axis=1
            )
            active = active[unconverged]
            counts = counts[unconverged]
    mixture = (np.repeat(weights, word_counts, axis=1) * likelihoods).sum(axis=0)
    return weights, np.add.reduceat(
        np.log(mixture), group_offsets(word_counts)[:-1], dtype=np.float64
    )


def _select_components(
    word_loglik: np.ndarray,
    word_counts: np.ndarray,
    text_loglik: np.ndarray,
    penalty: float,
):
    """Return each text's mixture weights for the components with the best penalised likelihood.

    ``text_loglik`` holds each text's log-likelihood under each single component.
    """
    likelihoods = np.exp(word_loglik)
    full_weights, upper_bound = _fit_mixture_weights(
        likelihoods, word_counts, np.ones_like(text_loglik)
    )
    rank = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    component_penalty = penalty + np.log(word_counts) / 2

    weights = np.eye(len(text_loglik))[:, text_loglik.argmax(axis=0)]
    best_score = text_loglik.max(axis=0)
    for num_extra in range(1, len(text_loglik)):
        can_improve = upper_bound - num_extra * component_penalty > best_score
        if not can_improve.any():
            break
        active = np.flatnonzero(can_improve)
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, word_counts), axis=1
        )
        fitted, score = _fit_mixture_weights(
            active_likelihoods,
            word_counts[active],
            (full_weights * (rank <= num_extra))[:, active],
        )
        score -= num_extra * component_penalty[active]
        improved = score > best_score[active]
        weights[:, active[improved]], best_score[active[improved]] = (
            fitted[:, improved],
            score[improved],
        )
    return weights


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.Array:
    word_loglik, word_counts = _word_log_likelihoods(texts, model)
    has_words = word_counts > 0
    num_langs = len(model.languages)
    shares = np.zeros((len(texts), num_langs))
    scores = np.zeros(len(texts))
    top_lang = np.full(len(texts), num_langs)
    if has_words.any():
        text_loglik = np.add.reduceat(
            word_loglik,
            group_offsets(word_counts[has_words])[:-1],
            axis=1,
            dtype=np.float64,
        )
        weights = _select_components(
            word_loglik, word_counts[has_words], text_loglik, penalty
        )
        odds = np.exp(text_loglik - text_loglik.max(axis=0))
        confidence = (odds * (weights > 0)).sum(axis=0) / odds.sum(axis=0)
        lang_weights = weights[:num_langs]
        max_weight = weights[:num_langs].max(axis=0)
        shares[has_words], scores[has_words] = lang_weights.T, np.minimum(
            max_weight * confidence, 1
        )
        top_lang[has_words] = np.where(
            max_weight > 0, lang_weights, text_loglik[:num_langs]
        ).argmax(axis=0)

    labels = pa.array([*model.languages, UNDETERMINED])
    text_idx, lang_idx = np.nonzero(shares)
    order = np.lexsort((-shares[text_idx, lang_idx], text_idx))
    lang_shares = pa.record_batch(
        {"lang": labels.take(lang_idx), "share": shares[text_idx, lang_idx]}
    )
    lang_shares = to_list_array(
        np.bincount(text_idx, minlength=len(texts)),
        lang_shares.take(order).to_struct_array(),
    )
    predictions = {
        "lang_pred": labels.take(top_lang),
        "score": scores,
        "languages": lang_shares,
    }
    return pa.record_batch(predictions).to_struct_array()
