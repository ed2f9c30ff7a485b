"""Test vectorized word splitting and hashing against a per-text reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from alluvia.llm.words import iter_chunks, split_words
from tests.llm.corpus import split_into_words

TEXTS = st.lists(st.none() | st.text("ab\0é\U0001f600 \n", max_size=40), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_words_match_reference_and_map_one_to_one_to_hashes(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_into_words(text)]
    vocabulary, indices = words.vocabulary()
    assert vocabulary.take(indices).to_pylist() == expected
    assert words.counts.tolist() == [len(split_into_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None)
@given(TEXTS)
def test_chunks_cover_every_text_exactly_once(texts):
    chunks = iter_chunks(pa.array(texts, pa.string()), chunk_bytes=30)
    assert [text for chunk in chunks for text in texts[chunk]] == texts
