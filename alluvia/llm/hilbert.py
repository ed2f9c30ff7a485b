"""The Hilbert curve index of a point, as a column expression.

The index is computed one bit level at a time, using state transition tables built according to
Hamilton, "Compact Hilbert Indices" (2006).
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DIMENSIONS = 6


def _build_transition_tables(dimensions: int) -> tuple[list[int], list[int]]:
    """Build tables mapping each state and cube corner to its visit rank and next state.
    A state is an orientation of the curve, encoded as its row offset in the two tables.
    """
    num_corners = 1 << dimensions

    def rotate_left(bits: int, axis: int) -> int:
        shift = (axis + 1) % dimensions
        return (bits << shift | bits >> (dimensions - shift)) % num_corners

    def to_gray_code(number: int) -> int:
        return number ^ number >> 1

    size = dimensions * num_corners * num_corners
    ranks, next_states = [0] * size, [0] * size
    for row_offset in range(0, size, num_corners):
        axis, entry = divmod(row_offset // num_corners, num_corners)
        for rank in range(num_corners):
            corner = rotate_left(to_gray_code(rank), axis) ^ entry
            odd_rank = (rank - 1) | 1 if rank else 0
            next_entry = entry ^ rotate_left(to_gray_code(odd_rank & ~1), axis)
            next_axis = (axis + (odd_rank ^ (odd_rank + 1)).bit_length()) % dimensions
            ranks[row_offset + corner] = rank
            next_states[row_offset + corner] = (
                next_axis * num_corners + next_entry
            ) * num_corners
    return ranks, next_states


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point with integer coordinates in ``[0, 2 ** bits)``."""
    dimensions = len(coordinates)
    if not 1 <= dimensions <= MAX_DIMENSIONS or not 1 <= bits * dimensions <= 62:
        raise ValueError(
            f"the curve takes 1 to {MAX_DIMENSIONS} dimensions and 62 bits in all"
        )
    ranks, next_states = (
        F.from_json(F.lit(str(table)), "array<int>")
        for table in _build_transition_tables(dimensions)
    )

    def advance_state(state: Column, level: Column) -> Column:
        bit_values = (
            F.getbit(coord, level) * (1 << axis)
            for axis, coord in enumerate(coordinates)
        )
        table_offset = sum(bit_values, state["row"])
        index = F.shiftleft(state["index"], dimensions) + ranks[table_offset]
        return F.struct(index.alias("index"), next_states[table_offset].alias("row"))

    initial_state = F.struct(
        F.lit(0).cast("long").alias("index"), F.lit(0).alias("row")
    )
    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), initial_state, advance_state
    )["index"]
