"""Grid geometry: point-to-cell mapping and cell adjacency."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallygrid.functions.numbers import int_div, truncate


@dataclass(frozen=True)
class Grid:
    """A grid of square cells over the integer coordinates ``1..width`` by ``1..height``.

    Cell ids start at 1 in the top left corner, in row-major order. The y axis points up, so the
    row index increases as y decreases. Rows and columns are zero-based. Edges do not wrap around.

    ``cell_size`` may be a column, so that one table can hold cells of several sizes.
    """

    width: int = 10_000
    height: int = 10_000
    cell_size: int | Column = 20

    def __post_init__(self) -> None:
        if isinstance(self.cell_size, Column):
            return
        if min(self.width, self.height, self.cell_size) < 1:
            raise ValueError(f"extents and cell size must be positive: {self}")
        if self.width % self.cell_size or self.height % self.cell_size:
            raise ValueError(f"extents must be multiples of the cell size: {self}")

    @property
    def cols(self) -> int | Column:
        return _floor_divide(self.width, self.cell_size)

    @property
    def rows(self) -> int | Column:
        return _floor_divide(self.height, self.cell_size)

    @property
    def cell_count(self) -> int | Column:
        return self.rows * self.cols

    def with_cell_size(self, cell_size: int | Column) -> Grid:
        """Return a grid with the same extent and the given cell size."""
        return replace(self, cell_size=cell_size)

    def contains(self, x: Column, y: Column) -> Column:
        """Check whether a truncated point is within bounds; never true for null, NaN or infinity.

        Comparing the raw values allows predicate pushdown to Parquet and cannot overflow.
        """
        return (x >= 1) & (x < self.width + 1) & (y >= 1) & (y < self.height + 1)

    def row_at(self, y: Column) -> Column:
        return int_div(self.height - truncate(y), self.cell_size)

    def col_at(self, x: Column) -> Column:
        return int_div(truncate(x) - 1, self.cell_size)

    def cell_at(self, x: Column, y: Column) -> Column:
        """Return the id of the cell that contains an in-bounds point."""
        return self.cell_id(self.row_at(y), self.col_at(x))

    def cell_id(self, row: Column, col: Column) -> Column:
        return row * self.cols + col + 1

    def row_of(self, cell_id: Column) -> Column:
        return int_div(cell_id - 1, self.cols)

    def col_of(self, cell_id: Column) -> Column:
        return (cell_id - 1) % self.cols

    def has_cell(self, row: Column, col: Column) -> Column:
        return row.between(0, self.rows - 1) & col.between(0, self.cols - 1)

    def neighbor_count(self, cell_id: Column, radius: int = 1) -> Column:
        """Count the other cells within ``radius`` rows and columns: 3, 5 or 8 at radius 1."""

        def clamped_span(index: Column, size: int) -> Column:
            last_index = F.least(index + radius, F.lit(size - 1))
            return last_index - F.greatest(index - radius, F.lit(0)) + 1

        area = clamped_span(self.row_of(cell_id), self.rows) * clamped_span(
            self.col_of(cell_id), self.cols
        )
        return (area - 1).cast("int")

    def parent_id(self, cell_id: Column, parent_size: int | Column) -> Column:
        """Return the id of the cell of size ``parent_size`` that contains the given cell."""
        ratio = _floor_divide(parent_size, self.cell_size)
        row = int_div(self.row_of(cell_id), ratio)
        col = int_div(self.col_of(cell_id), ratio)
        return self.with_cell_size(parent_size).cell_id(row, col)

    def require_nesting(self, parent_sizes: Iterable[int]) -> None:
        """Raise unless each parent size divides the extents and is a multiple of the cell size."""
        for size in parent_sizes:
            if self.with_cell_size(size).cell_size % self.cell_size:
                raise ValueError(
                    f"cells of size {self.cell_size} do not nest in size {size}"
                )


def _floor_divide(dividend: int | Column, divisor: int | Column) -> int | Column:
    if isinstance(dividend, Column) or isinstance(divisor, Column):
        return int_div(F.lit(dividend), divisor)
    return dividend // divisor


DEFAULT_GRID = Grid()
