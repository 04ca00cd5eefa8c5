"""Incrementally update the genre and profession bridges, built from comma-separated lists.

Each list is replaced in full. The parent entity (a title or person) gets the distinct bridge rows
from all its source rows in the latest snapshot that contains it, which may leave it with none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelstar.operators.frames import measure, union_all
from reelstar.operators.joins import lookup
from reelstar.operators.keys import assign_keys, highest_key
from reelstar.operators.sparse_joins import lookup_sparse
from reelstar.plans import gold
from reelstar.plans.model import AUDIT_FIELDS, STAR
from reelstar.plans.recipes import BUILD_SPECS
from reelstar.session import stage, stage_and_count
from reelstar.sources.lake import Lake

# Maps each bridge table to its source list column.
LIST_BRIDGES = {
    "bridge_title_genre": "genres",
    "bridge_profession": "primary_profession",
}


def merge_lists(lake: Lake, bridge: str, source_df: DataFrame) -> None:
    """Merge cleaned source rows with a `snapshot_at` column into a bridge table.

    Parents must already exist in their dimension. New list items from any snapshot are inserted
    into the item dimension with the next surrogate keys. Neither table is written unless it
    changes, and bridge rows for an unchanged list keep their keys and audit columns.
    """
    spec = BUILD_SPECS[bridge]
    parent_lookup, item_lookup = spec.lookups
    lists_df = stage(
        source_df.select(
            parent_lookup.column, "snapshot_at", LIST_BRIDGES[bridge]
        ).distinct()
    )
    _insert_new_members(
        lake,
        item_lookup.dimension,
        BUILD_SPECS[item_lookup.dimension].candidates(lists_df),
    )

    last_seen_df = lists_df.groupBy(parent_lookup.column).agg(
        F.max("snapshot_at").alias("snapshot_at")
    )
    parents_df = stage(
        gold.resolve_foreign_keys(lake, last_seen_df, [parent_lookup]).filter(
            ~gold.is_orphan([parent_lookup])
        )
    )
    latest_df = lookup(
        lists_df, parents_df, [parent_lookup.column, "snapshot_at"], "left_semi"
    )
    items_df = lookup(spec.candidates(latest_df), parents_df, parent_lookup.column)
    bridge_columns = [
        field.name for field in STAR[bridge].fields[1:] if field not in AUDIT_FIELDS
    ]
    incoming_df = stage(
        gold.resolve_foreign_keys(lake, items_df, [item_lookup])
        .select(bridge_columns)
        .distinct()
    )
    _replace_bridge_rows(
        lake, bridge, parents_df.select(parent_lookup.foreign_key), incoming_df
    )


def _insert_new_members(lake: Lake, dimension: str, members_df: DataFrame) -> None:
    existing_df = lake.read(gold.gold_table(dimension))
    new_df, new_count = stage_and_count(
        members_df.join(existing_df, members_df.columns, "left_anti")
    )
    if new_count:
        _store(lake, dimension, existing_df, new_df)


def _replace_bridge_rows(
    lake: Lake, bridge: str, parents_df: DataFrame, incoming_df: DataFrame
) -> None:
    existing_df = lake.read(gold.gold_table(bridge))
    join_keys = parents_df.columns
    matched_df = lookup_sparse(existing_df, parents_df, join_keys, "left_semi").select(
        incoming_df.columns
    )
    signed_df = union_all(
        [
            matched_df.withColumn("surplus", lit(1)),
            incoming_df.withColumn("surplus", lit(-1)),
        ]
    )
    diff_df = signed_df.groupBy(incoming_df.columns).agg(
        F.sum("surplus").alias("surplus")
    )
    changed_keys_df, changed_count = stage_and_count(
        diff_df.filter("surplus != 0").select(join_keys).distinct()
    )
    if changed_count:
        unchanged_df = lookup_sparse(
            existing_df, changed_keys_df, join_keys, "left_anti"
        )
        _store(
            lake,
            bridge,
            unchanged_df,
            lookup(incoming_df, changed_keys_df, join_keys, "left_semi"),
        )


def _store(lake: Lake, table: str, unchanged_df: DataFrame, new_df: DataFrame) -> None:
    key_column = STAR[table].key
    existing_df = lake.read(gold.gold_table(table))
    keyed_df = assign_keys(
        new_df, new_df.columns, key_column, after=highest_key(existing_df, key_column)
    )
    output_df = union_all(
        [unchanged_df, keyed_df.withColumns(gold.audit_columns(lake.run))]
    )
    lake.revise(gold.gold_table(table), output_df.select(existing_df.columns), measure)
