"""A merge-on-read lake table for streaming upserts without a full scan or rewrite per batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql.functions import col, count, lit, rank

from reelstar.operators.frames import union_all
from reelstar.operators.layout import skipping_filter
from reelstar.session import stage
from reelstar.sources.lake import Lake, TableRecord
from reelstar.streaming.feeds import batch_part_name

# The part holding the initial rows. Its name sorts before all batch part names.
BASE_PART = "base"


class KeyedTable:
    """A table that resolves each key to its rows from the latest batch containing that key.

    Each batch writes a delta part with only the changed keys. Once `max_changes` deltas accumulate,
    the next batch compacts them into one, or into a new base if they total at least as many rows
    as the current base. Parts are sorted by key, so selective lookups skip most of the data.
    """

    def __init__(
        self, lake: Lake, name: str, key: Sequence[str], max_changes: int = 16
    ):
        self.lake = lake
        self.name = name
        self.key = list(key)
        self.max_changes = max_changes

    def seed(self, df: DataFrame) -> None:
        """Write the initial rows unless the table is already initialized."""
        self._store(BASE_PART, df, follows=None)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the current table, or its state at the start of batch `before_batch`."""
        parts = self._live_parts(before_batch).values()
        return self._combine([self.lake.load([part]) for part in parts])

    def matching(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return rows for the keys in a materialized `keys_df`, as of the start of the batch."""
        key_filter = skipping_filter(keys_df, self.key[0])
        part_dfs = [
            self.lake.load([part]).filter(key_filter)
            for part in self._live_parts(batch_id).values()
        ]
        return self._combine(part_dfs).join(keys_df, self.key, "left_semi")

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Replace all rows for the keys in `df`. Replaying a committed batch is a no-op."""
        parts = self._live_parts(batch_id)
        (base, *deltas), follows = parts.values(), max(parts)
        if len(deltas) >= self.max_changes:
            delta_dfs = [*(self.lake.load([part]) for part in deltas), df]
            if (
                sum(part.findings["row_count"] for part in deltas)
                < base.findings["row_count"]
            ):
                df, follows = self._latest(delta_dfs), min(parts)
            else:
                df = self._combine([self.lake.load([base]), *delta_dfs])
                follows = None
        self._store(batch_part_name(batch_id), df, follows)

    def accumulate(self, batch_id: int, df: DataFrame, *aggregates: Column) -> None:
        """Aggregate the new and existing rows for each key in `df` and upsert the result."""
        df = stage(df)
        existing_df = self.matching(batch_id, df)
        aggregated_df = existing_df.unionByName(df).groupBy(self.key).agg(*aggregates)
        self.upsert(batch_id, aggregated_df.to(existing_df.schema))

    def _store(self, part_name: str, df: DataFrame, follows: str | None) -> None:
        """Write a delta on top of the part `follows`, or a full base if `follows` is None."""
        sorted_df = (
            df.sortWithinPartitions(self.key) if follows else df.orderBy(self.key)
        )
        observation = Observation()
        metadata = {"whole": follows is None, "follows": follows}
        observed_df = sorted_df.observe(observation, count("*").alias("row_count"))
        self.lake.append(
            self.name,
            part_name,
            observed_df,
            lambda _: observation.get | metadata,
            listed=False,
        )

    def _live_parts(self, before_batch: int | None) -> dict[str, TableRecord]:
        """Return the latest base part and its active deltas, oldest first."""
        names = self.lake.part_names(self.name)
        if before_batch is not None:
            names = [name for name in names if name < batch_part_name(before_batch)]
        name = next(
            (name for name in reversed(names) if self.lake.part(self.name, name)), None
        )
        live_parts = {}
        while name:
            live_parts[name] = self.lake.part(self.name, name)
            name = live_parts[name].findings["follows"]
        return dict(reversed(live_parts.items()))

    def _combine(self, part_dfs: Sequence[DataFrame]) -> DataFrame:
        base_df, *delta_dfs = part_dfs
        if not delta_dfs:
            return base_df
        unchanged_df = base_df.join(
            union_all(delta_dfs).select(self.key), self.key, "left_anti"
        )
        return union_all(
            df.select(base_df.columns) for df in (unchanged_df, self._latest(delta_dfs))
        )

    def _latest(self, delta_dfs: Sequence[DataFrame]) -> DataFrame:
        if len(delta_dfs) == 1:
            return delta_dfs[0]
        versioned_df = union_all(
            df.withColumn("_age", lit(-index)) for index, df in enumerate(delta_dfs)
        )
        recency_rank = rank().over(Window.partitionBy(self.key).orderBy("_age"))
        return (
            versioned_df.withColumn("_age", recency_rank)
            .filter(col("_age") == 1)
            .drop("_age")
        )
