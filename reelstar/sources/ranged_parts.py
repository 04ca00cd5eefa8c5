"""Range-based pruning for append-only tables whose part names encode min and max values."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.operators.frames import measure
from reelstar.sources.lake import Lake, TableRecord


class ValueRange(NamedTuple):
    """An inclusive range of integers, such as file IDs or epoch days."""

    low: int
    high: int

    @classmethod
    def of(cls, df: DataFrame, column: Column) -> ValueRange | None:
        stats = measure(df, low=F.min(column), high=F.max(column))
        return None if stats["low"] is None else cls(stats["low"], stats["high"])

    def part_name(self, prefix: str) -> str:
        return f"{prefix}_{self.low}_{self.high}"

    def parts_in(self, lake: Lake, table: str) -> list[TableRecord]:
        """Return committed parts that may overlap this range, without opening any others."""
        names = (name for name in lake.part_names(table) if self._may_overlap(name))
        return [record for name in names if (record := lake.part(table, name))]

    def _may_overlap(self, part_name: str) -> bool:
        _, *bounds = part_name.split("_")
        return len(bounds) != 2 or (
            int(bounds[0]) <= self.high and self.low <= int(bounds[1])
        )
