"""Handling of large near-duplicate clusters (families), which have too many pairs to compare individually.

A family's centre is the set of shingles present in most of its members, and most members are close to it. The
overlap of two sets is at least the sum of their overlaps with the centre, minus the centre's size. Members close
enough to the centre are therefore pairwise similar and form a clique, whose links can be counted without any
comparisons. The remaining members are compared, but are delta-encoded against the centre for the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastleg.llm.corpus import Stage
from lastleg.operators.joins import lookup_join

# Results are exact for any centre. A majority vote over this many members is enough to produce a large clique.
_CENTRE_SAMPLE_SIZE = 32


def find_families(
    neighbourhoods: DataFrame,
    distinct_sets: DataFrame,
    percent: int,
    min_family_size: int,
    stage: Stage,
) -> tuple[DataFrame, DataFrame]:
    """Return the neighbourhoods merged to one pivot per family, and the ``centre`` of each such ``pivot``.

    For members of a family's clique, the ``clique`` column is set to the family's pivot.
    """
    members = neighbourhoods.withColumn("pivot", F.explode("pivots")).drop("pivots")
    large_pivots = stage(
        members.groupBy("pivot")
        .agg(F.count("*").alias("crowd"))
        .where(F.col("crowd") >= min_family_size)
    )
    if large_pivots.isEmpty():
        empty_centres = large_pivots.select("pivot", F.array("pivot").alias("centre"))
        return (
            neighbourhoods.withColumn("clique", F.lit(None).cast("long")),
            empty_centres,
        )

    merged = stage(_merge_overlapping_neighbourhoods(members, large_pivots, stage))
    family_sets = merged.dropna(subset="family").join(
        distinct_sets.select("id", "size", "shared"), "id"
    )
    centres = stage(
        _compute_centres(
            family_sets.where(F.pmod(F.xxhash64("id"), "crowd") < _CENTRE_SAMPLE_SIZE)
        )
    )
    min_overlap = 2 * F.size(F.array_intersect("shared", "centre")).cast(
        "long"
    ) - F.size("centre")
    in_clique = (100 + percent) * min_overlap >= 2 * percent * F.col("size")
    cliques = (
        lookup_join(family_sets, centres, "family", spread_by="id")
        .where(in_clique)
        .select("id", F.col("family").alias("clique"))
    )
    return stage(
        merged.drop("family", "crowd").join(cliques, "id", "left")
    ), centres.toDF("pivot", "centre")


def compute_clique_links(neighbourhoods: DataFrame, stage: Stage) -> DataFrame:
    """Return each clique member's ``id``, ``root`` (the clique's smallest id) and count of ``links`` to the rest."""
    members = neighbourhoods.dropna(subset="clique")
    totals = stage(
        members.groupBy("clique").agg(
            F.min("id").alias("root"), F.sum("copies").alias("documents")
        )
    )
    return lookup_join(members, totals, "clique", spread_by="id").selectExpr(
        "id", "root", "documents - copies AS links"
    )


def _merge_overlapping_neighbourhoods(
    members: DataFrame, large_pivots: DataFrame, stage: Stage
) -> DataFrame:
    """Map each large neighbourhood to the most common minimum large pivot among its sets.

    A family spans several neighbourhoods that contain mostly the same sets, so this merges them under one pivot.
    """
    large_members = lookup_join(members, large_pivots, "pivot", spread_by="id")
    with_min_pivot = large_members.withColumn(
        "first", F.min("pivot").over(Window.partitionBy("id"))
    )
    families = stage(
        with_min_pivot.groupBy("pivot", "crowd").agg(
            F.mode("first", deterministic=True).alias("family")
        )
    )
    return (
        lookup_join(members, families, "pivot", "left", spread_by="id")
        .groupBy("id", "n_shared", "copies")
        .agg(
            F.collect_set(F.coalesce("family", "pivot")).alias("pivots"),
            F.min("family").alias("family"),
            F.min_by("crowd", "family").alias("crowd"),
        )
    )


def _compute_centres(sample: DataFrame) -> DataFrame:
    with_sample_size = sample.withColumn(
        "voters", F.count("*").over(Window.partitionBy("family"))
    )
    shingles = with_sample_size.select(
        "family", "voters", F.explode("shared").alias("shingle")
    )
    majority_shingles = (
        shingles.groupBy(shingles.columns)
        .count()
        .where(2 * F.col("count") > F.col("voters"))
    )
    return majority_shingles.groupBy("family").agg(
        F.collect_list("shingle").alias("centre")
    )
