"""Tests that character model count tables scale with the corpus. All words are synthetic."""

import random

import numpy as np
import pytest

from alluvia.llm.deobfuscation import train_spelling_model
from alluvia.llm.language import train_language_model
from tests.llm.corpus import make_documents


@pytest.fixture(scope="module")
def large_alphabet(spark):
    rng = random.Random(1)
    alphabet = [chr(0x4E00 + offset) for offset in range(3000)]
    texts = (
        " ".join("".join(rng.sample(alphabet, 6)) for _ in range(1500))
        for _ in range(8)
    )
    return make_documents(spark, *((0, text, "zz") for text in texts))


def test_count_tables_stay_sparse_with_large_alphabet(large_alphabet):
    for model in train_language_model(large_alphabet).characters, train_spelling_model(
        large_alphabet
    ):
        assert 0 < np.mean(model.counts > 0) <= 1 / 16


def test_table_at_size_limit_warns_and_counts_all_ngrams(large_alphabet, caplog):
    counts = train_language_model(
        large_alphabet, max_table_bytes=1 << 21
    ).characters.counts
    assert counts.nbytes == 1 << 21 and "blurs their counts" in caplog.text
    # Each word has 7 symbols that each end 5 n-grams (lengths 0 to 4), plus 2 word-start contexts.
    assert counts.sum(dtype=np.int64) == 8 * 1500 * (7 * 5 + 2)
