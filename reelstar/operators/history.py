"""Slowly changing dimensions (SCD) on plain files.

Changes arrive as snapshot records, with at most one row per natural key and `snapshot_at`. Multiple
snapshots are applied in a single pass, with the same result as applying them sequentially. Window
partitions hold one row per snapshot, so their size does not grow with data volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from reelstar.functions.times import OPEN_END, timestamp_literal
from reelstar.operators.frames import union_all
from reelstar.operators.keys import assign_keys, highest_key
from reelstar.operators.sparse_joins import lookup_sparse
from reelstar.session import stage, stage_and_count

NEW = "new"
VERSIONED = "versioned"
CORRECTED = "corrected"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class HistorySpec:
    """SCD config: `tracked` columns are versioned (Type 2), `corrected` ones are updated in place."""

    natural_key: str
    tracked: tuple[str, ...]
    corrected: tuple[str, ...]

    @property
    def values(self) -> tuple[str, ...]:
        return self.tracked + self.corrected

    @property
    def timeline(self) -> WindowSpec:
        return Window.partitionBy(self.natural_key).orderBy("snapshot_at")


def has_changed(*columns: str) -> Column:
    """Return whether a `classify_changes` row differs from the previous row in any of `columns`."""
    previous_values = struct(*(col(f"previous.{name}") for name in columns))
    return ~struct(*columns).eqNullSafe(previous_values)


def classify_changes(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add the key's `previous` values and the `change` type to each snapshot record."""
    previous_values = lag(struct(*spec.values)).over(spec.timeline)
    change_type = (
        when(col("previous").isNull(), NEW)
        .when(has_changed(*spec.tracked), VERSIONED)
        .when(has_changed(*spec.corrected), CORRECTED)
        .otherwise(UNCHANGED)
    )
    return snapshots.withColumn("previous", previous_values).withColumn(
        "change", change_type
    )


def build_versions(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one row per version with its latest values, 1-based number and validity period."""
    starts_version = col("change") != CORRECTED
    running_window = spec.timeline.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    changes = (
        classify_changes(snapshots, spec)
        .filter(col("change") != UNCHANGED)
        .withColumns(
            {
                "version_number": count_if(starts_version)
                .over(running_window)
                .cast("int"),
                "effective_date": F.max(when(starts_version, col("snapshot_at"))).over(
                    running_window
                ),
                "_next_change": lead("change").over(spec.timeline),
                "_closed_at": lead("snapshot_at").over(spec.timeline),
            }
        )
    )
    return (
        changes.filter(~col("_next_change").eqNullSafe(CORRECTED))
        .withColumns(
            {
                "end_date": coalesce("_closed_at", timestamp_literal(OPEN_END)),
                "modified_date": coalesce("_closed_at", "snapshot_at"),
                "is_current": col("_closed_at").isNull(),
            }
        )
        .drop("snapshot_at", "previous", "change", "_next_change", "_closed_at")
    )


def merge_history(
    dimension: DataFrame,
    snapshots: DataFrame,
    spec: HistorySpec,
    key: str,
    audit_columns: Mapping[str, Column],
) -> DataFrame:
    """Merge snapshots into an SCD Type 2 dimension, setting `audit_columns` on changed rows.

    New versions get the next surrogate keys, ordered by time and natural key, and keep the first
    version's `created_date`. Records no newer than their key's last change are ignored, so the merge
    is idempotent. Only keys present in `snapshots` are sorted; other rows pass through.
    If nothing changes, `dimension` itself is returned.
    """
    changed = _changed_versions(dimension, snapshots, spec, key)
    changed, change_count = stage_and_count(
        changed.withColumns(dict(audit_columns)).select(dimension.columns)
    )
    if not change_count:
        return dimension
    updated = changed.filter(col(key).isNotNull())
    inserted = assign_keys(
        changed.filter(col(key).isNull()).drop(key),
        ["effective_date", spec.natural_key],
        key,
        after=highest_key(dimension, key),
    )
    unchanged = lookup_sparse(dimension, updated, key, "left_anti")
    return union_all([unchanged, updated, inserted]).select(dimension.columns)


def _changed_versions(
    dimension: DataFrame, snapshots: DataFrame, spec: HistorySpec, key: str
) -> DataFrame:
    natural_key = spec.natural_key
    matched = lookup_sparse(
        dimension.filter("is_current"), snapshots, natural_key, "left_semi"
    )
    current = matched.select(
        natural_key,
        *spec.values,
        col("modified_date").alias("snapshot_at"),
        struct(key, "effective_date", "created_date", "modified_date").alias("_own"),
    )
    last_modified = col("_stored.modified_date")
    timeline = (
        current.unionByName(snapshots, allowMissingColumns=True)
        .withColumn("_stored", F.max("_own").over(Window.partitionBy(natural_key)))
        .filter(
            col("_own").isNotNull()
            | last_modified.isNull()
            | (col("snapshot_at") > last_modified)
        )
    )
    is_existing_version = last_modified.isNotNull() & (col("version_number") == 1)
    existing_effective_date = when(is_existing_version, col("_stored.effective_date"))
    first_effective_date = F.min("effective_date").over(Window.partitionBy(natural_key))
    return (
        build_versions(timeline, spec)
        .filter(last_modified.isNull() | (col("modified_date") > last_modified))
        .withColumns(
            {
                key: when(is_existing_version, col(f"_stored.{key}")),
                "created_date": coalesce("_stored.created_date", first_effective_date),
                "effective_date": coalesce(existing_effective_date, "effective_date"),
            }
        )
    )


def flag_invalid_versions(dimension: DataFrame, natural_key: str) -> DataFrame:
    """Add an `is_faulty` flag marking versions that are inconsistent with their key's history.

    Validity periods must be non-empty and contiguous; only the latest version is open and current.
    """
    version_window = Window.partitionBy(natural_key).orderBy("effective_date")
    with_next_date = dimension.withColumn(
        "_next", lead("effective_date").over(version_window)
    )
    is_valid = (
        (col("effective_date") < col("end_date"))
        & (col("end_date") == coalesce("_next", timestamp_literal(OPEN_END)))
        & (col("is_current") == col("_next").isNull())
    )
    return with_next_date.withColumn("is_faulty", ~is_valid.eqNullSafe(True)).drop(
        "_next"
    )


def upsert(
    target: DataFrame,
    snapshots: DataFrame,
    match: Sequence[str],
    key: str,
    audit_columns: Mapping[str, Column],
) -> DataFrame:
    """Upsert snapshots into an SCD Type 1 table, setting `audit_columns` on changed rows.

    Rows matched on `match` take the latest snapshot's values, unless they were modified at or after
    that snapshot. Inserts get the next surrogate keys, ordered by first snapshot time and `match`.

    Changes are detected from the target's join keys and dates alone. Only candidate rows are then
    joined in full to the updates. If nothing changes, `target` itself is returned.
    """
    match = list(match)
    value_columns = [
        name for name in snapshots.columns if name not in (*match, "snapshot_at")
    ]
    record = struct(col("snapshot_at").alias("modified_date"), *value_columns)
    latest = stage(
        snapshots.groupBy(*match).agg(
            F.min("snapshot_at").alias("_first_seen"), F.max(record).alias("_latest")
        )
    )
    matched = lookup_sparse(
        target.select(*match, "modified_date"), latest, match, "left_semi"
    )
    min_modified_date = F.min("modified_date").alias("_oldest")
    match_stats = matched.groupBy(match).agg(
        min_modified_date, count("*").alias("_held")
    )
    is_new = isnull("_held")
    needs_upsert = is_new | (col("_latest.modified_date") > col("_oldest"))
    changes, change_count = stage_and_count(
        latest.join(match_stats, match, "left").filter(needs_upsert)
    )
    if not change_count:
        return target

    new_values = {
        name: col(f"_latest.{name}") for name in ("modified_date", *value_columns)
    } | audit_columns
    is_newer = col("_latest.modified_date") > col("modified_date")
    updated = lookup_sparse(target, changes.filter(~is_new), match, "left").withColumns(
        {
            name: when(is_newer, value).otherwise(col(name))
            for name, value in new_values.items()
        }
    )
    inserted = assign_keys(
        changes.filter(is_new),
        ["_first_seen", *match],
        key,
        after=highest_key(target, key),
    ).withColumns(new_values)
    return updated.select(target.columns).unionByName(inserted.select(target.columns))
