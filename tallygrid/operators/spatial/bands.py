"""Partition the grid so that neighbouring cells are co-located.

Shuffling every cell to its neighbours would move each cell nine times per step. Instead, the grid
is partitioned into bands of rows, each with a margin (halo) of replicated adjacent rows. After
that single shuffle, all steps are partition-local.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numbers import int_div
from tallygrid.grid import Grid


@dataclass(frozen=True)
class GridBands:
    """Row bands for operations that read up to ``margin`` rows away within each ``by`` group.

    Band size is bounded by the grid, regardless of skew in the points.
    """

    grid: Grid
    margin: int
    by: Sequence[str] = ()

    @property
    def keys(self) -> list[str]:
        """The columns to include in a ``groupBy`` to avoid a shuffle."""
        return [*self.by, "_band", "_turn"] if self.by else ["_band"]

    def split(self, cells: DataFrame) -> DataFrame:
        """Repartition cells by band, replicating each to any band whose margin contains it.

        Bands are assigned to partitions round-robin, because hashing a few dozen of them would
        cause skew. Sorting improves CPU cache locality when aggregating neighbouring cells.
        """
        row = self.grid.row_of(F.col("cell_id"))
        height = self._height
        first = int_div(F.greatest(row - self.margin, F.lit(0)), height).cast("int")
        last = int_div(
            F.least(row + self.margin, F.lit(self.grid.rows - 1)), height
        ).cast("int")
        replicated = cells.withColumn("_band", F.explode(F.sequence(first, last)))
        num_partitions = int(
            cells.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        if self.by:
            partition_id = F.col("_band") + F.pmod(
                F.hash(*self.by), F.lit(num_partitions)
            )
            partitioned = replicated.withColumn("_turn", partition_id).repartitionById(
                num_partitions, "_turn"
            )
        else:
            partitioned = replicated.repartitionById(
                min(num_partitions, math.ceil(self.grid.rows / height)), "_band"
            )
        return partitioned.sortWithinPartitions(*self.by, "cell_id")

    def holds(self, cell_id: Column, margin: int = 0) -> Column:
        """Check whether a cell lies in the current record's band, extended by ``margin`` rows."""
        offset = self.grid.row_of(cell_id) - F.col("_band") * self._height
        return offset.between(-margin, self._height - 1 + margin)

    def trim(self, cells: DataFrame) -> DataFrame:
        """Drop the replicated margin rows and the band columns, so each cell appears once."""
        return cells.filter(self.holds(F.col("cell_id"))).drop("_band", "_turn")

    @property
    def _height(self) -> int:
        return max(16, 3 * self.margin)
