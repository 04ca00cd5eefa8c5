"""Reports on the collaboration graph, which connects people credited on the same title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from reelstar.operators import graph
from reelstar.operators.joins import lookup
from reelstar.plans.catalogue import open_catalogue
from reelstar.session import stage


def _build_network(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    credits_df, people_df = open_catalogue(spark, location).numbered_credits()
    edges_df = (
        credits_df.select("name_key", "title_key").toDF("member", "group").distinct()
    )
    return stage(edges_df), people_df.toDF("member", "nconst")


def collaboration_components(spark: SparkSession, location: str) -> DataFrame:
    """Return the ID (minimum `nconst`) and size of each credited person's connected component."""
    edges_df, people_df = _build_network(spark, location)
    members_df = stage(
        graph.connected_components(edges_df).join(people_df, "member").drop("member")
    )
    components_df = members_df.groupBy("component").agg(
        F.min("nconst").alias("network_id"), count("*").alias("network_size")
    )
    return lookup(members_df, components_df, "component").select(
        "nconst", "network_id", "network_size"
    )


def collaboration_distance(spark: SparkSession, location: str) -> DataFrame:
    """Return each credited person's degrees of separation from the person with the most titles."""
    edges_df, people_df = _build_network(spark, location)
    title_counts_df = edges_df.groupBy("member").count().join(people_df, "member")
    source_node_df = stage(title_counts_df.orderBy(desc("count"), "nconst").limit(1))
    distances_df = graph.shortest_distances(edges_df, source_node_df).join(
        people_df, "member"
    )
    centre_nconst = source_node_df.select("nconst").scalar().alias("centre_nconst")
    return distances_df.select("nconst", centre_nconst, "distance")


def person_influence(
    spark: SparkSession, location: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each credited person's PageRank in the person-title graph (mean node score is 1)."""
    edges_df, people_df = _build_network(spark, location)
    scores_df = graph.pagerank(edges_df, steps, damping).join(people_df, "member")
    return scores_df.select("nconst", "degree", "score").toDF(
        "nconst", "titles", "influence"
    )
