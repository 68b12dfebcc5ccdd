"""Position on a Hilbert curve as a column expression, for any number of dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _set(cells: Column, i: int, value: Column, dims: int) -> list[Column]:
    return [value if j == i else cells[j] for j in range(dims)]


def curve_index(coordinates: list[Column], bits: int) -> Column:
    """Index along the Hilbert curve through a grid of ``2**bits`` cells a side.

    ``coordinates`` are integers from 0 to ``2**bits - 1``. Points next to each
    other on the curve are neighbours in the grid, so a run of the curve spans a
    narrow range of every dimension. The rotation of each sub-cube is undone one
    bit level and axis at a time, then the bits are Gray-decoded and interleaved.
    """
    dims = len(coordinates)
    if dims * bits > 62:
        raise ValueError("the index must fit into a long")
    point = F.array(*[c.cast("long") for c in coordinates])

    def turn(axis: int, side: int):
        def step(cells: Column) -> Column:
            low = F.lit(side - 1).cast("long")
            flipped = F.array(*_set(cells, 0, cells[0].bitwiseXOR(low), dims))
            swap = cells[0].bitwiseXOR(cells[axis]).bitwiseAND(low)
            swapped = [cells[j].bitwiseXOR(swap) if j in (0, axis) else cells[j] for j in range(dims)]
            if axis == 0:
                swapped = [cells[j] for j in range(dims)]
            return F.when(cells[axis].bitwiseAND(F.lit(side).cast("long")) != 0, flipped).otherwise(F.array(*swapped))

        return step

    def let(value: Column, body) -> Column:
        # Binds an intermediate value once, so that expressions do not double at each level.
        return F.transform(F.array(value), body)[0]

    for level in range(bits - 1, 0, -1):
        for axis in range(dims):
            point = let(point, turn(axis, 1 << level))

    def gray(cells: Column) -> Column:
        out = [cells[0]]
        for j in range(1, dims):
            out.append(cells[j].bitwiseXOR(out[-1]))
        return F.array(*out)

    def unfold(cells: Column) -> Column:
        fix = F.lit(0).cast("long")
        for level in range(bits - 1, 0, -1):
            low = F.lit((1 << level) - 1).cast("long")
            bit = F.shiftright(cells[dims - 1], level).bitwiseAND(F.lit(1).cast("long"))
            fix = fix.bitwiseXOR(bit * low)
        return F.transform(cells, lambda c: c.bitwiseXOR(fix))

    def interleave(cells: Column) -> Column:
        index = F.lit(0).cast("long")
        for level in range(bits):
            for axis in range(dims):
                bit = F.shiftright(cells[axis], level).bitwiseAND(F.lit(1).cast("long"))
                index = index.bitwiseOR(F.shiftleft(bit, level * dims + dims - 1 - axis))
        return index

    return let(let(let(point, gray), unfold), interleave)
