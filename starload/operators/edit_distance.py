"""Exact edit-distance self-join that avoids an all-pairs comparison.

If a string is split into k + 1 segments, any string of equal or greater length within k edits contains one of those
segments unchanged at a nearby position (Li et al., "Pass-Join", 2011). Only strings that share a segment need to be
compared. Oversized buckets, such as those for a common first name, are split again by removing the shared segment
and applying the same rule to the remaining text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    levenshtein,
    lit,
    overlay,
    struct,
    substr,
    xxhash64,
)

from starload.operators.joins import join_lookup
from starload.operators.unions import union_all
from starload.scratch import materialize

MAX_BUCKET_SIZE = 64


def find_similar_texts(
    df: DataFrame, max_edits: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Find all pairs of different texts in the same block that are at most ``max_edits`` edits apart.

    The input must have distinct ``block`` and ``text`` rows. Each pair is returned once, with the columns ``block``,
    ``text_a``, ``text_b`` and ``distance``.
    """
    # Each entry probes for texts that are `surplus` code points shorter than its own. Anchors form the index side of
    # the join: entries with zero surplus whose segments were all extracted without a shift.
    entries = df.withColumn(
        "surplus", explode(lit(list(range(max_edits + 1))))
    ).withColumns(
        {
            "bucket": xxhash64("block", F.length("text") - col("surplus")),
            "rest": col("text"),
            "is_anchor": col("surplus") == 0,
        }
    )
    entries = _split_buckets_by_segment(
        entries.filter(F.length("text") >= col("surplus")), max_edits
    )
    final_entries = []
    while not (
        oversized := _find_oversized_buckets(entries, max_edits, max_bucket_size)
    ).isEmpty():
        flagged = materialize(
            join_lookup(entries, oversized, ["bucket"], spread_by="text")
        )
        final_entries.append(flagged.filter(col("count").isNull()).drop("count"))
        entries = _split_buckets_by_segment(
            flagged.filter(col("count").isNotNull()).drop("count"), max_edits
        )
    return _compare_candidates(union_all([*final_entries, entries]), max_edits)


def _split_buckets_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode entries by segment and valid shift, hashing each into a sub-bucket and removing the segment."""
    num_segments = max_edits + 1
    shifts = [
        struct(lit(segment).alias("segment"), lit(shift).alias("shift"))
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
    ]
    segment = col("segment")
    shift = col("shift")
    surplus = col("surplus")
    target_length = F.length("rest") - surplus
    start, end = (
        floor(target_length * boundary / num_segments).cast("int")
        for boundary in (segment, segment + 1)
    )
    position, length = start + shift + 1, end - start
    # At least one unchanged segment has, on each side, no more edits than there are segments on that side.
    in_bounds = (
        (F.abs(surplus - shift) <= max_edits - segment)
        & (position >= 1)
        & (end + shift <= F.length("rest"))
    )
    updated_cols = {
        "bucket": xxhash64("bucket", segment, substr("rest", position, length)),
        "rest": overlay("rest", lit(""), position, length),
        "is_anchor": col("is_anchor") & (shift == 0),
    }
    return (
        entries.select("*", inline(array(*shifts)))
        .filter(in_bounds)
        .withColumns(updated_cols)
        .drop(segment, shift)
    )


def _find_oversized_buckets(
    entries: DataFrame, max_edits: int, max_bucket_size: int
) -> DataFrame:
    """Return buckets with more than ``max_bucket_size`` anchors that are still long enough to split."""
    splittable = entries.filter(col("is_anchor") & (F.length("rest") > max_edits))
    return splittable.groupBy("bucket").count().filter(col("count") > max_bucket_size)


def _compare_candidates(entries: DataFrame, max_edits: int) -> DataFrame:
    anchors = entries.filter("is_anchor").select(
        "bucket", "block", col("text").alias("text_a")
    )
    probes = entries.select("bucket", "block", "surplus", col("text").alias("text_b"))
    # Force a sort-merge join: Spark greatly underestimates both sides, so neither is safe to broadcast.
    return (
        probes.join(anchors.hint("merge"), ["bucket", "block"])
        .filter((col("surplus") > 0) | (col("text_a") < col("text_b")))
        .select(
            "block",
            "text_a",
            "text_b",
            levenshtein("text_a", "text_b", max_edits).alias("distance"),
        )
        .filter(col("distance") > 0)
        .distinct()
    )
