"""Test deobfuscation and toxicity scoring on held-out texts. All insults are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from alluvia.llm import deobfuscation
from alluvia.llm.characters import to_symbols
from alluvia.llm.deobfuscation import restore_texts
from alluvia.llm.toxicity import train_toxicity_model, score_toxicity
from alluvia.llm.words import code_points
from tests.build import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "loser", "stupid", "worthless", "fool"]
OBFUSCATIONS = [
    str.upper,
    lambda word: word.translate(str.maketrans("ioest", "10357")),
    lambda word: word.translate(str.maketrans("is", "!$")),
    lambda word: " ".join(word),
    lambda word: ".".join(word),
    lambda word: word[:2] + word[2] * 6 + word[3:],
    lambda word: " ".join(word.replace("o", "0")) + ",",
]


def text(rng: random.Random, is_toxic: bool, obfuscate=str) -> str:
    words = generate_words(rng, rng.randint(30, 200))
    for _ in range(is_toxic * (2 + len(words) // 50)):
        words[rng.randrange(0, len(words), 2)] = obfuscate(rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(doc_id, text(rng, doc_id % 5 == 0)) for doc_id in range(300)]
    rows += [*enumerate(EDGE_CASE_TEXTS, 300), rows[0], (None, "idiot")]
    labels = [(doc_id, int(doc_id % 5 == 0 and doc_id < 300)) for doc_id in range(310)]
    edge_case_labels = [(0, 1), (1, None), (2, 7), (None, 1)]
    return train_toxicity_model(
        make_documents(spark, *rows),
        make_df(spark, LABELS_SCHEMA, *labels, *edge_case_labels),
    )


def restored(model, *texts: str | None) -> list[str]:
    return restore_texts(pa.array(texts, pa.string()), model.spelling).to_pylist()


def test_restores_obfuscated_words_in_context(model):
    cases = list(product(INSULTS, OBFUSCATIONS))
    texts = (f"Ther {obfuscate(word)} onan." for word, obfuscate in cases)
    assert restored(model, *texts) == [f"ther {word} onan" for word, _ in cases]
    assert restored(model, "id*ot", "stupid$$$ loser!!", "ther,onan 2024") == [
        "idiot",
        "stupid loser",
        "ther onan",
    ]


def test_rejoins_split_words_within_but_not_across_texts(model):
    fragmented_words = [
        "id iot",
        "stu pid",
        "s tupid",
        "stupi\nd",
        "wor thl ess",
        "fo ol",
        "stu p1d!",
    ]
    expected_words = [
        "idiot",
        "stupid",
        "stupid",
        "stupid",
        "worthless",
        "fool",
        "stupid",
    ]
    texts = (f"ther {word} onan" for word in fragmented_words)
    assert restored(model, *texts) == [f"ther {word} onan" for word in expected_words]
    assert restored(model, "stu", None, "pid") == ["stu", "", "pid"]


def test_preserves_plain_text_and_handles_edge_cases(model):
    plain_text = text(random.Random(2), is_toxic=True)
    assert restored(model, plain_text, None, "", " \n", "...") == [
        plain_text,
        "",
        "",
        "",
        "",
    ]
    assert restored(model, "f", "o", "o") == ["f", "o", "o"]
    assert restored(model) == [] and len(restored(model, *EDGE_CASE_TEXTS)) == len(
        EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("span", ["l0$3r", "th3r-1n", "fooool", "7h*r", "a1!"])
def test_decoder_finds_lowest_cost_path(model, span):
    codes = code_points(pa.array([span]))[0]
    lattice = deobfuscation._Lattice(codes)
    steps = (
        lattice.arcs(np.array([pos]), np.array([pos == len(span)]))
        for pos in range(len(codes))
    )
    candidate_costs = {}
    for path in product(
        *(list(zip(output_codes, costs)) for _, output_codes, costs in steps)
    ):
        candidate = " ".join("".join(chr(code) for code, _ in path if code).split())
        log_likelihood = model.spelling.along(
            code_points(pa.array([candidate]))[0]
        ).sum()
        cost = sum(cost for _, cost in path) - log_likelihood
        candidate_costs[candidate] = min(cost, candidate_costs.get(candidate, np.inf))
    assert restored(model, span) == [min(candidate_costs, key=candidate_costs.get)]


def test_restores_insult_at_any_offset_in_long_letter_spaced_passage(model):
    prefixes = [
        ["fool"] * fool_count + ["loser"] * loser_count
        for fool_count in range(5)
        for loser_count in range(3, 13)
    ]
    passages = [[*prefix, "idiot", "stupid"] for prefix in prefixes]
    spaced_texts = (" ".join("".join(words)) for words in passages)
    assert restored(model, *spaced_texts) == [" ".join(words) for words in passages]


def reference_viterbi_decode(span: str, spelling_model) -> str:
    """Decode the whole span with Viterbi, one path at a time and without pruning histories."""
    lattice = deobfuscation._Lattice(code_points(pa.array([span]))[0])
    paths = {0: (0.0, "")}
    for pos in range(len(span) + 1):
        _, codes, arc_costs = lattice.arcs(
            np.array([pos]), np.array([pos == len(span)])
        )
        histories = np.array(list(paths), np.uint64)
        next_paths = {}
        for code, arc_cost in zip(codes.tolist(), arc_costs.tolist()):
            symbols = to_symbols(np.full(len(paths), code))
            log_probs = spelling_model.log_probabilities(histories, symbols)[
                :, 0
            ].tolist()
            next_histories = spelling_model.following(histories, symbols).tolist()
            for history, log_prob, next_history in zip(
                paths, log_probs, next_histories
            ):
                cost, decoded = paths[history]
                if code and (history or chr(code) != " "):
                    history = next_history
                    cost = cost - log_prob
                    decoded = decoded + chr(code)
                next_paths[history] = min(
                    (cost + arc_cost, decoded), next_paths.get(history, (np.inf,))
                )
        paths = next_paths
    return min(paths.values())[1].strip()


@pytest.mark.parametrize("room", [None, 8])
def test_long_and_ambiguous_spans_match_reference_regardless_of_memory_limits(
    model, monkeypatch, room
):
    if room:
        monkeypatch.setattr(deobfuscation, "_PATHS_AT_ONCE", room)
        monkeypatch.setattr(deobfuscation, "_SPARE_NODES", room)
    rng = random.Random(4)
    spans = ["t" + "".join(rng.choices("1*7630e$", k=10)) + "r" for _ in range(30)]
    spans += [
        "-".join(rng.choices([*INSULTS, "l0$3r", "1d10t"], k=50)) for _ in range(5)
    ]
    assert restored(model, *spans) == [
        reference_viterbi_decode(span, model.spelling) for span in spans
    ]


def test_classifies_held_out_texts_with_unseen_obfuscations(spark, model):
    rng = random.Random(3)
    rows = [
        (doc_id, text(rng, doc_id % 2 == 1, rng.choice(OBFUSCATIONS)))
        for doc_id in range(200)
    ]
    docs = with_conflicting_columns(
        make_documents(spark, *rows, *((0, edge_case) for edge_case in EDGE_CASE_TEXTS))
    )
    scored_df = score_toxicity(docs, model)
    for row in scored_df.collect():
        assert row.score > 0.7 if row.doc_id % 2 else 0 <= row.score < 0.3
    assert_conflicting_columns_preserved(scored_df)


def test_model_trained_without_examples_returns_neutral_scores(spark):
    empty_model = train_toxicity_model(
        make_documents(spark), make_df(spark, LABELS_SCHEMA)
    )
    scored_df = score_toxicity(
        make_documents(spark, (1, "1d10t"), (2, None)), empty_model
    )
    assert [row.score for row in scored_df.collect()] == [0.5, 0.5]
    assert score_toxicity(make_documents(spark), empty_model).collect() == []
