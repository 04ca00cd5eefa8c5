from threading import Event
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from reelstar.errors import MissingTableError
from reelstar.run import run_concurrently
from reelstar.session import apply_session_defaults, get_shared_dir
from reelstar.sources.lake import Lake
from tests.support import collect_sorted, settings


def test_reading_uncommitted_files_raises_missing_table_error(spark):
    lake = Lake(spark)
    spark.range(3).write.parquet(lake.path("numbers"))
    with pytest.raises(MissingTableError):
        lake.read("numbers")


def test_self_referencing_table_update_is_atomic(spark):
    lake = Lake(spark)
    lake.overwrite("numbers", spark.range(1))
    for _ in range(3):
        lake.revise("numbers", lake.read("numbers").select((col("id") + 1).alias("id")))
    with pytest.raises(PySparkException):
        lake.revise("numbers", lake.read("numbers").selectExpr("id div (id - 3) AS id"))
    assert collect_sorted(lake.read("numbers")) == [(3,)]

    lake.overwrite("numbers", spark.range(7, 8))
    assert collect_sorted(lake.read("numbers")) == [(7,)]


def test_partition_append_is_idempotent(spark):
    lake = Lake(spark)
    for partition in ("a", "b", "a"):
        lake.append("log", partition, spark.range(2))
    spark.range(50).write.parquet(lake.path("log/part=unfinished"))
    assert lake.read_parts("log", like=spark.range(0)).count() == 4


def test_failed_task_does_not_cancel_other_tasks(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, range(20), lambda divisor: completed.append(1 / divisor)
        )
    assert len(completed) == 19


def test_task_waits_only_for_its_own_dependencies(spark):
    dependencies = {
        "slow": [],
        "quick": [],
        "after slow": ["slow"],
        "after quick": ["quick"],
    }
    quick_branch_done, completed = Event(), []

    def run_task(name):
        assert name != "slow" or quick_branch_done.wait(60)
        completed.append(name)
        if name == "after quick":
            quick_branch_done.set()

    run_concurrently(spark, dependencies, run_task, after=dependencies.get)
    assert completed == ["quick", "after quick", "slow", "after slow"]


def test_session_defaults_do_not_override_explicit_config(spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with settings(spark, {conf_key: "false"}):
        assert apply_session_defaults(spark).conf.get(conf_key) == "false"


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_overwrite_failing_validation_leaves_table_unchanged(spark):
    lake = Lake(spark)
    lake.overwrite("numbers", spark.range(1))
    with pytest.raises(ZeroDivisionError):
        lake.overwrite("numbers", spark.range(5), lambda df: {"mean": 1 / 0})
    assert collect_sorted(lake.read("numbers")) == [(0,)]


def test_registered_tables_reflect_new_versions_and_partitions(spark):
    lake = Lake(spark)
    lake.overwrite("numbers", spark.range(1))
    lake.append("log", "a", spark.range(2))
    namespace = lake.register()
    for count in (2, 3):
        lake.revise("numbers", spark.range(count))
        lake.append("log", str(count), spark.range(2))
        assert spark.table(f"{namespace}.numbers").count() == count
        assert spark.table(f"{namespace}.log").count() == 2 * count

    lake.overwrite("numbers", spark.range(1).select(lit("new").alias("word")))
    Lake(spark, lake.root).overwrite("later", spark.range(1))
    assert collect_sorted(
        spark.sql(f"FROM {namespace}.numbers, {namespace}.later")
    ) == [("new", 0)]
