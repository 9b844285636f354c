"""Sets of hashes as bits: a test that never misses a member, small enough to send to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits for each member, and the most bits of a sketch (32 MB). A fuller sketch also lets through more hashes that are no members.
CELLS_PER_MEMBER, MOST_CELLS = 16, 1 << 28


def cell_count(members: int) -> int:
    """A power of two: the cells of a sketch for so many members."""
    return min(MOST_CELLS, 1 << max(6, (CELLS_PER_MEMBER * members).bit_length()))


def pack_cells(cells: DataFrame, count: int) -> np.ndarray:
    """The sketch of ``count`` cells in which those of ``cells`` (column ``cell``) are set."""
    packed = cells.groupBy(F.shiftright("cell", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 AS int))")).alias("bits")).toArrow()
    sketch = np.zeros(count >> 6, dtype=np.uint64)
    sketch[packed["at"].to_numpy()] = packed["bits"].to_numpy().view(np.uint64)
    return sketch


def cell_of(code: Column, count: int) -> Column:
    return F.pmod(code, F.lit(count)).cast("long")


def in_sketch(sketch: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which of ``codes`` fall into cells that are set."""
    cell = codes & np.int64(64 * len(sketch) - 1)
    return (sketch[cell >> 6] >> (cell & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
