"""Track the incremental refresh state of the stored star schema.

The lake table `refresh_status` has a single row, which an incremental refresh writes before its
first change and after its final validation. A full refresh invalidates it.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from reelstar.errors import StaleTableError
from reelstar.operators.frames import literal_rows
from reelstar.plans.model import STAR
from reelstar.sources.lake import Lake

STATUS_TABLE = "refresh_status"
STATUS_SCHEMA = (
    "run_id string, finished boolean, applied_lines bigint, highest_keys map<string, bigint>, "
    "builds map<string, string>"
)

# Dimensions that may be merged ahead of the facts and bridges. Their surrogate keys are contiguous.
MERGED_DIMENSIONS = ("gold_dim_title", "gold_dim_name")


@dataclass(frozen=True)
class RefreshStatus:
    """Progress of a refresh and the state of the star schema at that point."""

    run_id: str
    finished: bool
    applied_lines: int
    # High-water mark per merged dimension: the maximum key visible to lookups.
    highest_keys: dict[str, int]
    builds: dict[str, str]

    def covers(self, lake: Lake, ingested_count: int) -> bool:
        """Return True if no lines, title versions or people were added since this refresh."""
        return (
            self.applied_lines == ingested_count
            and self.highest_keys == _get_max_keys(lake)
        )

    def is_intact(self, lake: Lake) -> bool:
        """Return True if the refresh finished and no other job has rebuilt a table since."""
        return self.finished and self.builds == _builds(lake)


def _builds(lake: Lake) -> dict[str, str]:
    return {table: lake.require(f"gold_{table}").build for table in STAR}


def _get_max_keys(lake: Lake) -> dict[str, int]:
    return {
        table: lake.require(table).findings["row_count"] for table in MERGED_DIMENSIONS
    }


def read_status(lake: Lake) -> RefreshStatus | None:
    """Return the latest incremental refresh status since titles and people were loaded, or None."""
    return (
        RefreshStatus(**lake.require(STATUS_TABLE).findings)
        if lake.holds(STATUS_TABLE)
        else None
    )


def write_status(lake: Lake, applied_lines: int, finished: bool) -> None:
    status = RefreshStatus(
        lake.run.id, finished, applied_lines, _get_max_keys(lake), _builds(lake)
    )
    status_df = literal_rows(lake.spark, [asdict(status)], STATUS_SCHEMA)
    upstream_builds = {table: lake.require(table).build for table in MERGED_DIMENSIONS}
    lake.overwrite(STATUS_TABLE, status_df, lambda _: asdict(status), upstream_builds)


def require_finished_refresh(lake: Lake) -> RefreshStatus | None:
    """Return the refresh status, raising if an incremental refresh is unfinished."""
    status = read_status(lake)
    if status and not status.finished:
        raise StaleTableError(
            f"an incremental refresh of {lake.root} is unfinished; run it again"
        )
    return status


def get_max_linked_key(lake: Lake, dimension: str) -> int:
    """Return a dimension's maximum key as of when all facts and bridges were last linked to it.

    While a refresh is relinking them, return the dimension's current maximum key.
    """
    status_record = lake.record(STATUS_TABLE)
    dim_record = lake.require(dimension)
    if status_record is None or status_record.built_on[dimension] != dim_record.build:
        return dim_record.rows_at_load
    status = RefreshStatus(**status_record.findings)
    return (
        status.highest_keys[dimension]
        if status.finished
        else dim_record.findings["row_count"]
    )
