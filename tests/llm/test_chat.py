"""Round-trip and template edge-case tests for chat formatting. All turns are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from alluvia.llm.chat import Sample, format_chats, build_samples
from alluvia.llm.chat_template import CONTROL_STRINGS, Turn, parse, render, unescape
from tests.build import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, "\\", "[", "<", "s>", "é\n", "1probe1"])
)
ROLES = st.sampled_from(["user", "assistant", "system", "tool", "", "[/ROLE]"])


def extract_loss_span_texts(samples) -> list[str]:
    return [
        sample.formatted[start:stop]
        for sample in samples
        for _, start, stop in sample.loss_spans
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.builds(Turn, ROLES, ADVERSARIAL_FRAGMENTS.map("".join)),
        min_size=1,
        max_size=5,
    )
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(turns):
    [sample] = build_samples(turns, render, ["assistant"])
    assert parse(sample.formatted) == turns and not sample.rewritten
    assistant_texts = [turn.text for turn in turns if turn.role == "assistant"]
    assert list(map(unescape, extract_loss_span_texts([sample]))) == assistant_texts
    assert (
        "".join(sample.formatted[start:stop] for _, start, stop in sample.turn_spans)
        == sample.formatted
    )


DIALOGUE = [
    Turn("user", " yes "),
    Turn("assistant", "<think>hm</think>yes"),
    Turn("user", "and?"),
    Turn("assistant", "<think>so</think>no "),
]


def test_template_can_transform_turn_text():
    def render_trimmed_uppercase(turns):
        return "".join(f"{role}: {text.strip().upper()}\n" for role, text in turns)

    samples = build_samples(DIALOGUE, render_trimmed_uppercase, ["user"])
    assert extract_loss_span_texts(samples) == ["YES", "AND?"] and len(samples) == 1


def test_history_rewriting_template_yields_one_sample_per_context():
    def render_without_prior_reasoning(turns):
        *history, last_turn = turns
        return render(
            [
                *(
                    Turn(role, re.sub("<think>.*</think>", "", text))
                    for role, text in history
                ),
                last_turn,
            ]
        )

    samples = build_samples(DIALOGUE, render_without_prior_reasoning, ["assistant"])
    assert [sample.rewritten for sample in samples] == [False, True]
    assert extract_loss_span_texts(samples) == [DIALOGUE[1].text, DIALOGUE[3].text]
    assert "hm" not in samples[1].formatted


def test_rejects_template_with_text_dependent_delimiters():
    with pytest.raises(ValueError, match="depend on what the turn says"):
        build_samples(
            DIALOGUE,
            lambda turns: "".join(f"{len(text)}:{text}" for _, text in turns),
            [],
        )


def test_orders_edge_case_turns_and_splits_long_conversations(spark, tiny_slices):
    edge_case_rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        *[(1, 2, "assistant", "b")] * 2,
    ]
    edge_case_rows += [(1, 2, "assistant", "a")]
    edge_case_rows += [
        (None, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    long_chat_rows = [
        (2, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(45)
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, *reversed(edge_case_rows + long_chat_rows))
    )
    samples = (
        format_chats(turns_df, max_turns=20).orderBy("conv_id", "first_turn").collect()
    )

    assert [sample[:2] for sample in samples] == [
        (None, 0),
        (1, 0),
        (2, 0),
        (2, 20),
        (2, 40),
    ]
    assert extract_loss_span_texts(samples[:1]) == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert [text for _, text in parse(samples[1].formatted)] == [
        "",
        "a",
        "b",
        "b",
        "last",
    ]
    assert extract_loss_span_texts(samples[2:]) == [
        str(turn) for turn in range(1, 45, 2)
    ]


def numbering(turns):
    return "".join(f"{i} {role}: {text}\n" for i, (role, text) in enumerate(turns))


def blanking_old_turns(turns):
    """Blank the oldest turns, rewriting history at turns 20 (a part boundary) and 27 (mid-part)."""
    num_blanked = (len(turns) > 20) * 3 + (len(turns) > 27) * 2
    return render(
        [Turn(role, text * (i >= num_blanked)) for i, (role, text) in enumerate(turns)]
    )


@pytest.mark.parametrize(
    "template, length, options",
    [
        (render, 600, {}),
        (render, 5, {"max_turns": 1}),
        (numbering, 65, {"max_turns": 20}),
        (blanking_old_turns, 65, {"max_turns": 20}),
    ],
)
def test_concatenated_parts_match_full_conversation(
    spark, tiny_slices, template, length, options
):
    turns = [Turn("system", "Be brief.")]
    turns += [Turn(("assistant", "user")[i % 2], f"</s>é{i}") for i in range(1, length)]
    turns_df = make_df(
        spark, TURNS_SCHEMA, *((1, i, *turn) for i, turn in enumerate(turns))
    )
    merged_samples = []
    for part in (
        format_chats(turns_df, template, **options).orderBy("first_turn").collect()
    ):
        if part.rewritten or not merged_samples:
            merged_samples.append(Sample(rewritten=part.rewritten))
        sample, offset = merged_samples[-1], len(merged_samples[-1].formatted)
        sample.formatted += part.formatted
        sample.turn_spans += [
            (i, start + offset, stop + offset) for i, start, stop in part.turn_spans
        ]
        sample.loss_spans += [
            (i, start + offset, stop + offset) for i, start, stop in part.loss_spans
        ]
    assert merged_samples[-1].formatted == template(turns)
    assert merged_samples == build_samples(turns, template, ["assistant"])


def test_empty_input_yields_no_samples(spark):
    assert format_chats(make_df(spark, TURNS_SCHEMA)).collect() == []
