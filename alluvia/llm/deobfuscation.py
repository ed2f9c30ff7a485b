"""Deobfuscation of words such as ``1d10t``, ``i d i o t``, ``id iot`` and ``idiiiot``.

Text is modelled as plain words passed through a noisy channel that substitutes look-alikes for
letters, inserts separators and repeats letters. The candidate decodings of each observed character
form a lattice, and the Viterbi algorithm finds the most likely path under the channel model and a
character model of the corpus. Decoding is vectorised across the distinct lattices in a batch.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alluvia.llm.characters import (
    MAX_TABLE_BYTES,
    CharacterModel,
    train_character_model,
    to_symbols,
)
from alluvia.llm.frames import broadcast_model
from alluvia.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    is_letter,
    map_chunks,
    code_points,
    to_list_array,
    group_offsets,
    group_indices,
    concat_ranges,
    split_words,
)

# Candidate letters for each leetspeak character. An asterisk masks a vowel.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "lt",
    "8": "b",
    "9": "g",
    "!": "il",
    "#": "h",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Characters treated as punctuation rather than letters at the start or end of a word.
_LEADING_PUNCTUATION = "\"'[{<*#%&-_.,;:? "
_TRAILING_PUNCTUATION = "\"')]}>*#%&-_.,;:?! "

# Cost of each noisy-channel edit, as a negative log-probability.
_SWAP = 2.0
_SEPARATOR = 2.5
_DOUBLING = 5.0
_STRETCHING = 1.0
_STRAY_SIGN, _STRAY_DIGIT = 2.0, 4.0

_MIN_SPACED_LETTERS = 3
# If a word's ending cost exceeds this, the following space may also be noise.
_UNLIKELY_ENDING_COST = 4.0
# Each step has fixed overhead, so split spans at about this length, but only where paths converge.
_CHUNK_LENGTH = 64
# Memory limits for decoding; they do not affect the result.
_CHARACTERS_AT_ONCE = 1 << 17
_PATHS_AT_ONCE = 1 << 17
_SPARE_NODES = 1 << 19
_SPACE = ord(" ")


def train_spelling_model(
    docs: DataFrame,
    *,
    order: int = 5,
    table_bits: int = 21,
    max_table_bytes: int = MAX_TABLE_BYTES,
    text_column: str = "text",
) -> CharacterModel:
    """Train a character model on the words in ``docs`` that do not appear obfuscated.

    The table grows with the corpus, from ``2 ** table_bits`` cells up to ``max_table_bytes``.
    """
    texts = docs.select(F.lit(0).alias("model"), F.col(text_column).alias("text"))
    return train_character_model(
        texts,
        1,
        _count_plain_words,
        order=order,
        bits=table_bits,
        max_bytes=max_table_bytes,
    )


def deobfuscate(
    docs: DataFrame, model: CharacterModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``restored`` column to ``docs`` with the output of :func:`restore_texts`."""
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("string")
    def restore_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(
            lambda chunk: restore_texts(chunk, model_broadcast.value), texts
        )

    return docs.withColumn("restored", restore_udf(F.make_valid_utf8(text_column)))


def restore_texts(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Decode each text to its most likely words, lowercased and joined by single spaces.

    Punctuation and numbers are dropped. Null texts become empty strings.
    """
    spans = _split_into_spans(texts, model)
    vocab, span_ids = spans.vocabulary()
    stripped = _strip_punctuation(vocab).dictionary_encode()
    decoded = _read(stripped.dictionary, model)
    span_ids = stripped.indices.to_numpy()[span_ids]
    non_empty = (pc.binary_length(decoded).to_numpy() > 0)[span_ids]
    counts = np.bincount(group_indices(spans.counts)[non_empty], minlength=len(texts))
    return pc.binary_join(to_list_array(counts, decoded.take(span_ids[non_empty])), " ")


def _strip_punctuation(spans: pa.Array) -> pa.Array:
    return pc.ascii_rtrim(
        pc.ascii_ltrim(spans, _LEADING_PUNCTUATION), _TRAILING_PUNCTUATION
    )


def _split_into_spans(texts: pa.Array, model: CharacterModel | None = None) -> Words:
    """Split texts on whitespace into spans to decode, merging runs of single characters.

    If ``model`` is given, a word with an unlikely ending is also merged with the next word.
    """
    words = split_words(pc.utf8_lower(texts))
    data = np.frombuffer(words.data, np.uint8)
    lead_byte = data[words.starts]
    char_ends = (
        words.starts
        + 1
        + (lead_byte >= 0xC0)
        + (lead_byte >= 0xE0)
        + (lead_byte >= 0xF0)
    )
    is_single = char_ends == words.ends
    may_end = (
        is_single
        | np.isin(np.arange(256), list(_TRAILING_PUNCTUATION.encode()))[data[char_ends]]
    )

    text_offsets = group_offsets(words.counts)
    continues_span = np.concatenate(
        [[False], is_single & np.append(may_end[1:], False)]
    )
    continues_span[text_offsets] = False
    run_bounds = np.flatnonzero(continues_span[1:] != continues_span[:-1]) + 1
    lengths = run_bounds[1::2] - run_bounds[0::2]
    too_short = lengths < _MIN_SPACED_LETTERS - 1
    continues_span[concat_ranges(run_bounds[0::2][too_short], lengths[too_short])] = (
        False
    )
    if model is not None:
        continues_span[1:] |= _has_unlikely_ending(words, model)
        continues_span[text_offsets] = False

    bounds = np.flatnonzero(~continues_span)
    counts = np.diff(np.searchsorted(bounds, text_offsets))
    return Words(
        words.data, words.starts[bounds[:-1]], words.ends[bounds[1:] - 1], counts
    )


def _has_unlikely_ending(words: Words, model: CharacterModel) -> np.ndarray:
    vocab, word_ids = words.vocabulary()
    codes, lengths = code_points(vocab)
    ends_in_letter = is_letter(codes[np.cumsum(lengths) - 2])
    return (ends_in_letter & (model.endings(codes)[:, 0] < -_UNLIKELY_ENDING_COST))[
        word_ids
    ]


def _run_lengths(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each character repeats the previous one, and the length of its run."""
    is_repeat = np.diff(codes, prepend=-1) == 0
    lengths = np.diff(np.flatnonzero(~is_repeat), append=len(codes))
    return is_repeat, np.repeat(lengths, lengths)


def _count_plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    vocab, span_ids = _split_into_spans(texts).vocabulary()
    stripped = _strip_punctuation(vocab).dictionary_encode()
    codes, lengths = code_points(stripped.dictionary)
    is_plain_letter = is_letter(codes) & (_run_lengths(codes)[1] < 3)
    letter_counts = np.add.reduceat(
        is_plain_letter, group_offsets(lengths)[:-1], dtype=np.int64
    )
    is_plain_word = (letter_counts == lengths - 1) & (letter_counts > 0)
    word_counts = np.bincount(
        stripped.indices.to_numpy()[span_ids], minlength=len(is_plain_word)
    )
    return stripped.dictionary.filter(is_plain_word), word_counts[is_plain_word]


class _Lattice:
    """Candidate decodings for each character in a batch of space-terminated spans."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.letter = codes, is_letter(codes)
        self._swaps = np.zeros((129, max(map(len, LOOK_ALIKES.values()))), np.uint32)
        literal_costs = np.zeros(129, np.float32)
        for char, letters in LOOK_ALIKES.items():
            self._swaps[ord(char), : len(letters)] = [ord(letter) for letter in letters]
            literal_costs[ord(char)] = _STRAY_DIGIT if char.isdigit() else _STRAY_SIGN

        self._sign = np.minimum(codes, 128)
        self.repeats, run_lengths = _run_lengths(codes)
        self._face = np.where(self.letter, codes, _SPACE)
        self._face_cost = literal_costs[self._sign]
        self._skip_cost = np.where(
            self.letter, np.inf, np.maximum(self._face_cost, _SEPARATOR)
        )
        repeat_costs = np.where(run_lengths[self.repeats] > 2, _STRETCHING, _DOUBLING)
        self._skip_cost[self.repeats] = np.where(
            self.letter[self.repeats], repeat_costs, _SWAP
        )

    def arcs(
        self, at: np.ndarray, is_final: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the source path, emitted code point and cost of each arc from positions ``at``.

        A character can be read literally (as a letter or word boundary), replaced by a look-alike
        letter, or skipped as noise, which emits 0. It cannot be skipped where ``is_final`` is set.
        """
        substitutions = self._swaps[self._sign[at]]
        substituted, choice = np.nonzero(substitutions)
        skipped = np.flatnonzero(np.isfinite(self._skip_cost[at]) & ~is_final)
        paths = np.concatenate([np.arange(len(at)), substituted, skipped])
        written = [
            self._face[at],
            substitutions[substituted, choice],
            np.zeros(len(skipped), np.uint32),
        ]
        costs = [
            self._face_cost[at],
            np.full(len(substituted), _SWAP),
            self._skip_cost[at[skipped]],
        ]
        return paths, np.concatenate(written), np.concatenate(costs)


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each key, breaking ties by first occurrence."""
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    min_costs = np.full(len(unique_keys), np.inf)
    argmins = np.full(len(unique_keys), len(keys))
    np.minimum.at(min_costs, group_ids, costs)
    candidates = np.flatnonzero(costs == min_costs[group_ids])
    np.minimum.at(argmins, group_ids[candidates], candidates)
    return argmins


class _BackpointerTree:
    """Viterbi backpointers: each node holds its parent, position and emitted code point."""

    def __init__(self):
        self._blocks = [np.zeros((3, 1), np.int64)]
        self.size = 1

    def extend(
        self, parents: np.ndarray, at: np.ndarray, written: np.ndarray
    ) -> np.ndarray:
        """Add a child to each of ``parents`` and return the new node ids. The root is node 0."""
        self._blocks.append(np.stack([parents, at, written]))
        self.size += len(parents)
        return np.arange(self.size - len(parents), self.size)

    def keep(self, nodes: np.ndarray) -> np.ndarray:
        """Prune the tree to ``nodes`` and their ancestors, and return the old-to-new id mapping."""
        tree = np.hstack(self._blocks)
        reachable = np.arange(self.size) == 0
        while len(nodes := nodes[~reachable[nodes]]):
            reachable[nodes] = True
            nodes = np.unique(tree[0, nodes])
        tree = tree[:, reachable]
        new_ids = np.cumsum(reachable) - 1
        tree[0] = new_ids[tree[0]]
        self._blocks, self.size = [tree], tree.shape[1]
        return new_ids

    def write(self, nodes: np.ndarray, output: np.ndarray) -> None:
        """Backtrack from ``nodes``, writing each code point to its position in ``output``."""
        parents, positions, written = np.hstack(self._blocks)
        while len(nodes := nodes[nodes != 0]):
            output[positions[nodes]] = written[nodes]
            nodes = parents[nodes]


def _split_into_chunks(
    lattice: _Lattice, starts: np.ndarray, lengths: np.ndarray, model: CharacterModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and initial history of independently decodable chunks.

    After enough unambiguous letters, all paths through a span converge on the same history.
    """
    positions = concat_ranges(starts, lengths)
    offsets = concat_ranges(0 * lengths, lengths)
    unambiguous = (lattice.letter & ~lattice.repeats)[positions]
    index = np.arange(len(positions))
    run_lengths = index - np.maximum.accumulate(np.where(unambiguous, -1, index))
    candidates = (
        np.flatnonzero((run_lengths >= model.order) & (offsets >= _CHUNK_LENGTH)) + 1
    )
    split_points = candidates[np.diff(candidates // _CHUNK_LENGTH, prepend=-1) != 0]
    chunk_starts = np.union1d(group_offsets(lengths)[:-1], split_points)

    histories = np.zeros(len(chunk_starts), np.uint64)
    is_split = offsets[chunk_starts] > 0
    for lag in range(model.order - 1, 0, -1):
        symbols = to_symbols(lattice.codes[positions[split_points] - lag])
        histories[is_split] = model.following(histories[is_split], symbols)
    return (
        positions[chunk_starts],
        np.diff(chunk_starts, append=len(positions)),
        histories,
    )


def _viterbi(
    lattice: _Lattice,
    starts: np.ndarray,
    lengths: np.ndarray,
    history: np.ndarray,
    model: CharacterModel,
    output: np.ndarray,
) -> list[np.ndarray]:
    """Decode the lowest-cost path through each chunk into ``output``.

    Returns the groups of chunks that were deferred because the batch had too many active paths.
    """
    chunk, cost = np.arange(len(starts)), np.zeros(len(starts))
    node, best = np.zeros_like(chunk), np.zeros_like(chunk)
    backpointers = _BackpointerTree()
    max_nodes = _SPARE_NODES
    deferred = []
    step = 0
    while len(chunk):
        is_final = lengths[chunk] == step + 1
        path, written, arc_cost = lattice.arcs(starts[chunk] + step, is_final)
        chunk, history, cost = chunk[path], history[path], cost[path] + arc_cost

        symbols = to_symbols(written)
        emits = (written != 0) & ((symbols != 0) | (history != 0))
        cost[emits] -= model.log_probabilities(history[emits], symbols[emits])[:, 0]
        history[emits] = model.following(history[emits], symbols[emits])

        ended, node = is_final[path], node[path]
        active = np.sort(
            _argmin_by_key(
                history * ~ended + chunk.astype(np.uint64) * GOLDEN_RATIO_64, cost
            )
        )
        emitting = active[emits[active]]
        node[emitting] = backpointers.extend(
            node[emitting], starts[chunk[emitting]] + step, written[emitting]
        )
        finished, active = active[ended[active]], active[~ended[active]]
        best[chunk[finished]] = node[finished]

        while (
            len(active) > _PATHS_AT_ONCE
            and len(active_chunks := np.unique(chunk[active])) > 1
        ):
            deferred.append(active_chunks[len(active_chunks) // 2 :])
            active = active[chunk[active] < deferred[-1][0]]
        chunk, history, cost, node = (
            values[active] for values in (chunk, history, cost, node)
        )
        if backpointers.size > max_nodes:
            new_ids = backpointers.keep(np.concatenate([node, best]))
            node, best, max_nodes = (
                new_ids[node],
                new_ids[best],
                2 * backpointers.size + _SPARE_NODES,
            )
        step += 1

    backpointers.write(best, output)
    return deferred


def _read(spans: pa.Array, model: CharacterModel) -> pa.Array:
    """Return the most likely decoding of each span. Spans of plain letters are left unchanged."""
    codes, lengths = code_points(spans)
    lattice = _Lattice(codes)
    offsets = group_offsets(lengths)[:-1]
    letter_counts = np.add.reduceat(lattice.letter, offsets, dtype=np.int64)
    has_repeats = np.logical_or.reduceat(lattice.repeats & lattice.letter, offsets)
    ambiguous = np.flatnonzero(
        (letter_counts > 0) & (has_repeats | (letter_counts < lengths - 1))
    )

    output = np.where(lattice.letter, codes, _SPACE)
    output[concat_ranges(offsets[ambiguous], lengths[ambiguous])] = 0
    starts, sizes, histories = _split_into_chunks(
        lattice, offsets[ambiguous], lengths[ambiguous], model
    )
    by_size = np.argsort(sizes, kind="stable")
    batch_ids = np.cumsum(sizes[by_size]) // _CHARACTERS_AT_ONCE
    pending = [by_size[batch_ids == batch_id] for batch_id in np.unique(batch_ids)]
    while pending:
        batch = pending.pop()
        deferred = _viterbi(
            lattice, starts[batch], sizes[batch], histories[batch], model, output
        )
        pending += [batch[indices] for indices in deferred]

    output[offsets + lengths - 1] = ord("\n")
    output = output[output != 0]
    output = output[(output != _SPACE) | (np.diff(output, prepend=-1) != 0)]
    lines = pa.array([output.tobytes().decode("utf-32-le")])
    return pc.ascii_trim(pc.split_pattern(lines, "\n").flatten()[: len(spans)], " ")
