"""Format conversations with any chat template and infer the loss mask by probing it.

A template is treated as a black box from turns to text. It is applied to successive prefixes of the
conversation, and the text each output appends is attributed to the latest turn. Rendering again
with probe strings in place of that turn's text separates the content from its delimiters. If an
output does not start with the previous one, the template rewrites history (for example, by dropping
the reasoning from earlier answers), and earlier spans are not valid for the new output.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, field
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alluvia.functions.text import null_to_empty
from alluvia.llm.chat_template import Turn, render
from alluvia.operators.ordered import SlicedWindow, key_total, running_sum

Template = Callable[[Sequence[Turn]], str]

# Two strings that no template should alter, and that differ in their first and last characters.
_PROBES = "1probe1", "2probe2"
_SPAN_TYPE = pa.struct(
    [("turn", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())]
)


@dataclass
class Sample:
    """A training sample. Each span holds a turn index and start and stop character offsets."""

    formatted: str = ""
    turn_spans: list[tuple[int, int, int]] = field(default_factory=list)
    loss_spans: list[tuple[int, int, int]] = field(default_factory=list)
    rewritten: bool = False


def build_samples(
    turns: Sequence[Turn],
    template: Template,
    loss_roles: Collection[str],
    turn_offset: int = 0,
    context: int = 0,
) -> list[Sample]:
    """Build samples from one or more turns, starting a new sample whenever history is rewritten.

    Each turn's span appears in exactly one sample, after the context it was rendered with.
    The first ``context`` turns are processed elsewhere: they get no spans, and their rendered text
    is stripped from a sample that continues it.
    """
    context_text = template(turns[:context]) if context else ""
    samples = [Sample(context_text)]
    for index, turn in enumerate(turns[context:], context):
        output = template(turns[: index + 1])
        text_start, text_stop = _find_text_span(
            turns[:index], turn.role, template, output
        )
        turn_start = len(samples[-1].formatted)
        if turn_start > text_start or not output.startswith(samples[-1].formatted):
            samples.append(Sample(rewritten=True))
            turn_start = text_start
        samples[-1].formatted = output
        samples[-1].turn_spans.append((turn_offset + index, turn_start, len(output)))
        if turn.role in loss_roles:
            samples[-1].loss_spans.append((turn_offset + index, text_start, text_stop))
    samples[0] = _strip_prefix(samples[0], len(context_text))
    return [sample for sample in samples if sample.turn_spans]


def _strip_prefix(sample: Sample, length: int) -> Sample:
    turn_spans, loss_spans = (
        [(turn, start - length, stop - length) for turn, start, stop in spans]
        for spans in (sample.turn_spans, sample.loss_spans)
    )
    return Sample(sample.formatted[length:], turn_spans, loss_spans)


def _find_text_span(
    history: Sequence[Turn], role: str, template: Template, output: str
):
    probed_a, probed_b = (template([*history, Turn(role, probe)]) for probe in _PROBES)
    start = _common_prefix_length(probed_a, probed_b)
    suffix_length = len(commonprefix([probed_a[start:][::-1], probed_b[start:][::-1]]))
    stop = len(output) - suffix_length
    if (
        start <= stop
        and output.startswith(probed_a[:start])
        and probed_a.endswith(output[stop:])
    ):
        return start, stop
    raise ValueError(
        f"the marks around turn {len(history)} depend on what the turn says"
    )


def _common_prefix_length(left: str, right: str) -> int:
    """Find the common prefix length by binary search, so comparisons run at native speed."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left.startswith(right[low:middle], low)
            else (low, middle - 1)
        )
    return low


def format_chats(
    turns: DataFrame,
    template: Template = render,
    *,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 256,
) -> DataFrame:
    """Build training samples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``first_turn`` (the zero-based index of the row's first non-context turn)
    and the fields of :class:`Sample`. Each conversation forms one sample, with a new sample
    starting at each ``rewritten`` row. Long conversations are split across tasks in chunks of
    ``max_turns``, which does not affect the text or mask: a row that is not ``rewritten`` holds
    only the text appended to the previous row, so concatenating a sample's rows by ``first_turn``
    gives the template's full output. Span offsets are relative to their own row's text.

    A template may depend on any earlier turn, so each chunk is rendered with its full history and
    the cost is quadratic in conversation length. Only :func:`render` is known to format turns
    independently; it needs just one turn of context, so its cost is linear.

    Every row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then by
    role and text. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. A template whose delimiters depend on the turn's text cannot be probed and
    raises an error. Other columns are ignored, and empty input produces no samples.
    """
    normalized_df = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    turn_index = F.col("place")
    last_index = F.col("total") - 1
    last_dependent_index = (
        F.least(turn_index + 1, last_index) if template is render else last_index
    )
    chunk_starts = F.sequence(
        turn_index - turn_index % max_turns, last_dependent_index, F.lit(max_turns)
    )
    chunks_df = (
        SlicedWindow(normalized_df, "conv_id", normalized_df.columns[1:])
        .scan(
            normalized_df,
            place=running_sum(F.lit(1), before=True),
            total=key_total(F.lit(1)),
        )
        .withColumn("first", F.explode(chunk_starts))
        .groupBy("conv_id", "first")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias(
                "turns"
            )
        )
    )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                yield _build_sample_batch(batch.slice(start, 256), template, loss_roles)

    spans_type = "array<struct<turn: long, start: long, stop: long>>"
    return chunks_df.mapInArrow(
        format_partition,
        f"conv_id {normalized_df.schema['conv_id'].dataType.simpleString()}, first_turn long, "
        f"formatted string, turn_spans {spans_type}, loss_spans {spans_type}, rewritten boolean",
    )


def _build_sample_batch(
    chunks: pa.RecordBatch, template: Template, loss_roles: Collection[str]
) -> pa.RecordBatch:
    row_indices, samples = [], []
    for row_index, chunk in enumerate(chunks.to_pylist()):
        turns = [Turn(turn["role"], turn["text"]) for turn in chunk["turns"]]
        turn_offset = chunk["turns"][0]["place"]
        chunk_samples = build_samples(
            turns,
            template,
            loss_roles,
            turn_offset,
            context=chunk["first"] - turn_offset,
        )
        row_indices += [row_index] * len(chunk_samples)
        samples += chunk_samples
    return pa.record_batch(
        {
            "conv_id": chunks["conv_id"].take(row_indices),
            "first_turn": [sample.turn_spans[0][0] for sample in samples],
            "formatted": [sample.formatted for sample in samples],
            "turn_spans": pa.array(
                [sample.turn_spans for sample in samples], pa.list_(_SPAN_TYPE)
            ),
            "loss_spans": pa.array(
                [sample.loss_spans for sample in samples], pa.list_(_SPAN_TYPE)
            ),
            "rewritten": [sample.rewritten for sample in samples],
        }
    )
