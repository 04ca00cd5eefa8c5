"""Run metadata and concurrent execution of independent pipeline steps."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, SparkSession

from reelstar.functions.times import timestamp_literal

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 16
DEFAULT_USER = "reelstar"

_ID_FORMAT = "%Y%m%dT%H%M%S%f"


@dataclass(frozen=True)
class Run:
    """A single load. Its timestamp (naive UTC) and user are recorded on every row it writes."""

    at: datetime
    user: str = DEFAULT_USER

    @classmethod
    def now(cls, user: str = DEFAULT_USER) -> Run:
        return cls(datetime.now(timezone.utc).replace(tzinfo=None), user)

    @classmethod
    def from_id(cls, run_id: str, user: str) -> Run:
        return cls(datetime.strptime(run_id, _ID_FORMAT), user)

    @property
    def id(self) -> str:
        return self.at.strftime(_ID_FORMAT)

    @property
    def timestamp(self) -> Column:
        return timestamp_literal(self.at)


# The load of the first full snapshot, which marks the start of all history.
INITIAL_LOAD = Run(datetime(2024, 1, 1))


def run_concurrently(
    spark: SparkSession,
    items: Iterable[Item],
    step: Callable[[Item], Result],
    after: Callable[[Item], Iterable[Item]] = lambda item: (),
) -> dict[Item, Result]:
    """Run `step` for each item, submitting Spark jobs concurrently, and return results by item.

    `after` gives an item's dependencies, which must precede it in `items`. A step waits for them
    and fails if they do. Errors are raised after all steps finish, so a restart can reuse the work.
    """
    futures: dict[Item, Future] = {}

    def run_after_dependencies(item: Item) -> Result:
        for dependency in filter(None, map(futures.get, after(item))):
            dependency.result()
        return step(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        for item in items:
            futures[item] = pool.submit(
                inheritable_thread_target(spark)(run_after_dependencies), item
            )
    return {item: future.result() for item, future in futures.items()}
