"""Prune candidate groups whose documents share a template or passage but are not near-duplicates.

A shingle is common if it occurs in multiple components, and private otherwise. Documents in
different components can only share common shingles, and each adds its private ones to their union.
So the Jaccard similarity of A and B is at most common(A) / (size(A) + private(B)). This upper bound
takes linear time to compute and eliminates most candidates without pairwise comparisons.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickloom.operators.skew import lookup_join
from tickloom.workspace import materialize


def within_reach(
    candidates: DataFrame, shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the `candidates` whose Jaccard upper bound is at least `threshold`.

    The bound applies to documents in other components with the same `leader`. It always holds, so
    pruning causes no false negatives.

    `candidates` has `leader`, `doc_id` and `n_shingles`. `shingles` has `doc_id`, `component_id`
    and one row for each distinct `shingle` of those documents.
    """
    is_common = (F.min("component_id") != F.max("component_id")).alias("is_common")
    common_shingles = (
        shingles.groupBy("shingle").agg(is_common).filter("is_common").select("shingle")
    )
    common_counts = (
        shingles.join(materialize(common_shingles), "shingle", "left_semi")
        .groupBy("doc_id")
        .agg(count("*").alias("n_common"))
    )
    candidates_with_counts = materialize(candidates.join(common_counts, "doc_id"))

    n_private = col("n_shingles") - col("n_common")
    min_private_counts = candidates_with_counts.groupBy("leader").agg(
        F.min(n_private).alias("least_private")
    )
    min_union_size = col("n_shingles") + col("least_private")
    return (
        lookup_join(candidates_with_counts, min_private_counts, ["leader"])
        .filter(
            col("n_common") * threshold.denominator
            >= min_union_size * threshold.numerator
        )
        .select(*candidates.columns)
    )
