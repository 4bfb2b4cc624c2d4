"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Compute each shingle's document frequency and sort each set from rare to frequent. Two similar sets must share a
   shingle in their short prefixes, so documents with only unique prefix shingles are pruned. This removes most.
2. Deduplicate identical sets and replicate each remaining set to the buckets of its prefix. Shingles are bucketed by
   their first location in the corpus, so a near-duplicate goes to one or two buckets rather than one per shingle.
3. Split large buckets into tiles and join each pair of tiles using signature trees. A pair of sets that shares
   several buckets is counted only in the first.
4. Compute the connected components.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starload.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_parent_indices,
    pack_binary,
    concat_ranges,
    is_duplicate_in_group,
    unpack_binary,
)
from starload.llm.blocks import Blocks, read_hash_frequencies
from starload.llm.links import (
    LINK_SUMMARY_SCHEMA,
    deduplicate_by_digest,
    label_components,
    shuffles_released,
    summarize_links,
)
from starload.llm.signature_tree import shared_token_bitmaps, find_similar_pairs
from starload.llm.texts import NON_SPACE, Texts, hash_word_ngrams
from starload.operators.joins import join_lookup, get_shuffle_partitions
from starload.scratch import staged

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75
TILE_SETS = 1024

_BUCKETS_PER_BLOCK = 8
# When sizing tiles, a set has a weight of one, plus one for every this many shingles.
_SET_SHINGLES = 512


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    block_bytes: int | None = None,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns, for each input row, ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and ``n_links`` (the number of directly linked rows). Words are split on ASCII whitespace, A to Z are
    lower-cased, and shingles are compared by 64-bit hash. A text with fewer than ``shingle_words`` words forms a
    single shingle, and long texts are never truncated.

    Null or blank texts have no links. A row with a null id has no links and a null component. Rows that share an id
    are treated as separate documents. Empty input produces an empty result.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    blocks = Blocks(docs, block_bytes)
    shingle_sets = blocks.each_with(
        blocks.census(lambda block: _hash_shingles(block, shingle_words)[0]),
        partial(
            _build_shingle_sets,
            width=shingle_words,
            percent=min_percent,
            n_blocks=blocks.count,
        ),
        "id bigint, n_shingles bigint, digest binary, shingles binary, buckets array<int>",
    )
    with (
        shuffles_released(docs.sparkSession),
        staged(shingle_sets) as shingle_sets,
        staged(
            deduplicate_by_digest(shingle_sets, "n_shingles", "shingles", "buckets")
        ) as nodes,
    ):
        tile_pairs = _build_tile_pairs(nodes, tile_sets)
        link_summaries = tile_pairs.applyInArrow(
            lambda group: _join_tiles(group, min_percent), LINK_SUMMARY_SCHEMA
        )
        labelled = label_components(
            shingle_sets.select("id", "n_shingles", "digest"), nodes, link_summaries
        )
    return labelled.select(
        col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )


def _hash_shingles(docs: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct shingle hashes, in document order, and the document index of each hash."""
    texts = Texts.of(docs["text"]).lower()
    words = texts.words(NON_SPACE)
    # Pad short texts with blank words so that each forms exactly one shingle.
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(
        texts.hash_words(words), np.repeat(words.bounds[1:], pad_lengths), 0
    )
    hashes, _ = hash_word_ngrams(
        padded, lengths_to_offsets(words.counts + pad_lengths), width
    )
    doc_indices = lengths_to_parent_indices(
        np.maximum(words.counts + pad_lengths - width + 1, 0)
    )
    is_first = ~is_duplicate_in_group(hashes, doc_indices)
    return hashes[is_first], doc_indices[is_first]


def _build_shingle_sets(
    docs: pa.Table, inbox: pa.Table, width: int, percent: int, n_blocks: int
) -> pa.Table:
    """Return each document's shingle count and, for join candidates, its digest, shared shingles and buckets."""
    hashes, doc_indices = _hash_shingles(docs, width)
    frequencies = read_hash_frequencies(hashes, inbox, n_blocks)
    set_sizes = np.bincount(doc_indices, minlength=len(docs))
    n_shared = np.bincount(doc_indices[frequencies.counts > 1], minlength=len(docs))
    min_overlap = (set_sizes * percent + 99) // 100
    is_candidate = (
        (set_sizes > 0)
        & (n_shared >= min_overlap)
        & docs["doc_id"].is_valid().to_numpy()
    )

    candidate_indices = np.flatnonzero(is_candidate[doc_indices])
    digests = np.zeros((2, len(docs)), np.uint64)
    np.add.at(digests[0], doc_indices[candidate_indices], hashes[candidate_indices])
    np.add.at(
        digests[1], doc_indices[candidate_indices], mix64(hashes[candidate_indices])
    )

    shared_indices = candidate_indices[frequencies.counts[candidate_indices] > 1]
    shared_indices = shared_indices[
        np.lexsort(
            (
                hashes[shared_indices],
                frequencies.counts[shared_indices],
                doc_indices[shared_indices],
            )
        )
    ]
    shingle_offsets = lengths_to_offsets(n_shared * is_candidate)
    prefix_indices = shared_indices[
        concat_ranges(shingle_offsets[:-1], (n_shared - min_overlap + 1) * is_candidate)
    ]
    n_buckets = n_blocks * _BUCKETS_PER_BLOCK
    buckets = (mix64(frequencies.homes[prefix_indices]) % np.uint64(n_buckets)).astype(
        np.int64
    )
    bucket_doc_indices, buckets = np.divmod(
        np.unique(doc_indices[prefix_indices] * n_buckets + buckets), n_buckets
    )
    bucket_offsets = lengths_to_offsets(
        np.bincount(bucket_doc_indices, minlength=len(docs))
    )
    return pa.table(
        {
            "id": docs["doc_id"],
            "n_shingles": set_sizes,
            "digest": pc.if_else(
                is_candidate,
                pack_binary(digests.T.ravel(), 2 * np.arange(len(docs) + 1)),
                None,
            ),
            "shingles": pack_binary(hashes[shared_indices], shingle_offsets),
            "buckets": pa.ListArray.from_arrays(
                bucket_offsets.astype(np.int32), buckets.astype(np.int32)
            ),
        }
    )


def _build_tile_pairs(nodes: DataFrame, tile_sets: int) -> GroupedData:
    """Group nodes by tile pair in each bucket with more than one node, assigning the pairs to tasks round-robin.

    If a full tile would exceed the average load per task, tiles shrink to as little as a quarter of ``tile_sets``.
    """
    entries = nodes.withColumn("bucket", explode("buckets"))
    n_partitions = get_shuffle_partitions(nodes)
    weight = F.sum(1 + floor(col("n_shingles") / _SET_SHINGLES))
    tile_capacity = min(
        max((entries.agg(weight).first()[0] or 0) / n_partitions, tile_sets / 4),
        tile_sets,
    )
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("sets"), ceil(weight / tile_capacity).alias("tiles")
    )
    buckets = buckets.filter("sets > 1").select(
        "bucket", least("sets", "tiles").alias("tiles")
    )
    pair_index = expr("bucket + high_tile * (high_tile + 1) DIV 2 + low_tile")
    return (
        join_lookup(
            entries, buckets, ["bucket"], "inner", spread_by="node", narrow=True
        )
        .withColumn(
            "earlier_buckets",
            F.filter("buckets", lambda bucket: bucket < col("bucket")),
        )
        .withColumn("tile", pmod(xxhash64("node"), "tiles"))
        .withColumn("other_tile", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns(
            {
                "low_tile": least("tile", "other_tile"),
                "high_tile": greatest("tile", "other_tile"),
            }
        )
        .withColumn("task", (pair_index % n_partitions).cast("int"))
        .drop("tiles", "other_tile", "buckets")
        .repartitionById(n_partitions, "task")
        .groupBy("task", "bucket", "low_tile", "high_tile")
    )


def _join_tiles(group: pa.Table, percent: int) -> pa.Table:
    # Similar sets tend to share their minimum hash, so sorting by it places them under the same tree nodes.
    shingles, offsets = unpack_binary(group["shingles"], np.uint64)
    tiles = group["tile"].to_numpy()
    high_tile = group["high_tile"][0].as_py()
    split_index = (
        None
        if group["low_tile"][0].as_py() == high_tile
        else int((tiles < high_tile).sum())
    )
    min_hashes = np.minimum.reduceat(shingles, offsets[:-1])
    group = group.take(np.lexsort((group["n_shingles"].to_numpy(), min_hashes, tiles)))

    shingle_bitmaps = shared_token_bitmaps(*unpack_binary(group["shingles"], np.uint64))
    earlier_buckets = group["earlier_buckets"].combine_chunks()
    earlier_bucket_bitmaps = shared_token_bitmaps(
        earlier_buckets.flatten().to_numpy(), earlier_buckets.offsets.to_numpy()
    )

    def deduplicate_pairs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_first = ~(earlier_bucket_bitmaps[left] & earlier_bucket_bitmaps[right]).any(
            axis=1
        )
        return left[is_first], right[is_first]

    pairs = find_similar_pairs(
        shingle_bitmaps, group["n_shingles"].to_numpy(), percent, split_index
    )
    return summarize_links(group, (deduplicate_pairs(*pair) for pair in pairs))
