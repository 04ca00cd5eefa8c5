"""Naive Bayes over sparse features, with the model stored in a table and applied with a join.

Every word and person in the catalogue can be a feature, so the model is never collected to the
driver. To keep the join small, weights for up to 32 classes are packed into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    desc,
    expr,
    floor,
    log,
    log1p,
    struct,
    zeroifnull,
    zip_with,
)

from reelstar.operators.joins import lookup
from reelstar.operators.keys import assign_keys
from reelstar.operators.ranking import with_share
from reelstar.session import stage

# Additive smoothing: the pseudocount per feature, distributed across classes by their priors.
SMOOTHING = 10

# Weights are fixed-point integers (millionths), so their sums are independent of row order.
_WEIGHT_UNITS = 1_000_000

_LANES = [f"_lane{lane}" for lane in range(32)]


def classify(examples: DataFrame, features: DataFrame, key: str) -> DataFrame:
    """Add the `predicted` class and a majority-class `baseline` to `examples`.

    Every example has a `key`; training examples also have a `label`. `features` contains distinct
    (`key`, `feature`) rows. Examples with no known features fall back to the majority class.
    """
    train = examples.select(key, "label").dropna()
    counts = with_share(train.groupBy("label").count(), "count", "prior")
    classes = stage(
        assign_keys(counts, [desc("count"), "label"], "class", after=-1).drop("count")
    )

    feature_counts = lookup(features, train, key).groupBy("feature", "label").count()
    log_lift = log1p(col("count") / (SMOOTHING * col("prior")))
    weights = _pivot_weight_blocks(
        lookup(feature_counts, classes, "label"), log_lift, "feature"
    )
    priors = _pivot_weight_blocks(classes, log("prior")).select(
        "block", array(*_LANES).alias("priors")
    )

    weight_sums = (
        lookup(features, weights, "feature")
        .groupBy(key, "block")
        .agg(array(*map(F.sum, _LANES)).alias("sums"))
    )
    scores = zip_with(
        "priors", "sums", lambda prior, weight: prior + zeroifnull(weight)
    )
    top_score = array_max("scores")
    top_class = col("block") * len(_LANES) + array_position("scores", top_score) - 1
    predictions = (
        lookup(weight_sums, priors, "block")
        .withColumn("scores", scores)
        .groupBy(key)
        .agg(
            F.min(struct(-top_score, top_class.alias("class")))["class"].alias("class")
        )
    )
    class_labels = classes.select("class", col("label").alias("predicted"))
    majority_label = classes.filter(col("class") == 0).select("label").scalar()
    return (
        examples.join(
            lookup(predictions, class_labels, "class").drop("class"), key, "left"
        )
        .withColumn("baseline", majority_label)
        .withColumn("predicted", coalesce("predicted", "baseline"))
    )


def _pivot_weight_blocks(class_df: DataFrame, weight: Column, *keys: str) -> DataFrame:
    weights = class_df.select(
        *keys,
        floor(col("class") / len(_LANES)).alias("block"),
        (col("class") % len(_LANES)).alias("lane"),
        (weight * _WEIGHT_UNITS).cast("bigint").alias("weight"),
    )
    exprs = (
        f"max(if(lane = {lane}, weight, NULL)) AS {name}"
        for lane, name in enumerate(_LANES)
    )
    return weights.groupBy(*keys, "block").agg(*map(expr, exprs))
