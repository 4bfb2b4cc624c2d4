"""Hash-partition documents into blocks of several megabytes and count hash frequencies across the corpus.

The text is shuffled once, and every pass over the blocks reuses that shuffle. Between passes, blocks exchange
*messages*: rows routed by their ``block`` column, whose other columns hold packed arrays. Each block pre-aggregates
its hashes before sending them, so a hash that occurs in a third of all documents still costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from starload.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_binary,
    run_offsets,
    unpack_binary,
)
from starload.llm.texts import select_id_and_text
from starload.operators.joins import join_lookup, get_shuffle_partitions
from starload.scratch import materialize

MIN_BLOCK_BYTES = 2**22
MAX_BLOCK_BYTES = 2**26

_ROW_BYTES = 64
_SECTIONS = 256


class Blocks:
    """A corpus partitioned into ``(block, doc_id, text)`` rows, with the block count derived from its measured size.

    The message exchange is all-to-all, so the default block size grows with the square root of the corpus size to
    avoid many small messages. A task needs about 25 times the block size in Python memory.

    Rows are assigned to blocks by a hash of their id and text. A group of duplicate rows is salted across all blocks
    if it exceeds the minimum block size.
    """

    def __init__(self, docs: DataFrame, block_bytes: int | None = None) -> None:
        docs = select_id_and_text(docs).withColumn("lot", xxhash64("doc_id", "text"))
        bucket_bytes = F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)
        is_skewed = (count("*") > 1) & (bucket_bytes > (block_bytes or MIN_BLOCK_BYTES))
        bucket_stats = docs.groupBy("lot").agg(
            bucket_bytes.alias("bytes"), is_skewed.alias("is_heavy")
        )
        total_bytes, n_skewed = bucket_stats.agg(
            coalesce(F.sum("bytes"), lit(1)), count_if("is_heavy")
        ).first()
        if n_skewed:
            docs = _salt_skewed_buckets(
                docs, materialize(bucket_stats.filter("is_heavy").select("lot"))
            )
        block_bytes = block_bytes or min(
            max(16 * isqrt(total_bytes), MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
        )
        cores = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(
            ceil(total_bytes / block_bytes),
            min(cores, ceil(16 * total_bytes / block_bytes)),
        )
        self._partitions = min(self.count, get_shuffle_partitions(docs))
        self._rows = docs.withColumn(
            "block", pmod("lot", lit(self.count)).cast("int")
        ).drop("lot")

    def each(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the documents of each block."""
        return self._by_block(self._rows).applyInArrow(lambda docs: func(docs), schema)

    def each_inbox(
        self, messages: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's incoming messages, without reading its documents."""
        return self._by_block(messages).applyInArrow(lambda inbox: func(inbox), schema)

    def each_with(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup documents and messages by block and apply ``func`` to each group.

        Document order is deterministic across passes and retries, so messages can refer to positions in a block.
        """
        cogrouped = self._by_block(self._rows).cogroup(self._by_block(messages))
        return cogrouped.applyInArrow(
            lambda docs, inbox: func(_sort_documents(docs), inbox), schema
        )

    def census(self, hash_func: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Count the hashes from ``hash_func`` across blocks. Decode the result with :func:`read_hash_frequencies`."""
        n_blocks = self.count
        partial_counts = self.each(
            lambda docs: _emit_partial_counts(
                hash_func(_sort_documents(docs)), docs["block"][0].as_py(), n_blocks
            ),
            "block int, sender int, key binary, count binary, section binary",
        )
        return self.each_inbox(
            partial_counts,
            _merge_partial_counts,
            "block int, sender int, count binary, home binary",
        )

    def _by_block(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self._partitions, "block").groupBy("block")


@dataclass(frozen=True)
class HashFrequencies:
    """The corpus-wide count of each hash in a block and, for repeated hashes, the location of the first occurrence.

    Both depend only on the hash, so they are consistent across blocks. Counts saturate for very frequent hashes, and
    key collisions occasionally merge two counts, but a count of one guarantees that a hash is unique. Each location
    in ``homes`` identifies one of a block's 256 sections, so the hashes of a duplicated passage usually share one.
    """

    counts: np.ndarray
    homes: np.ndarray


def read_hash_frequencies(
    hashes: np.ndarray, inbox: pa.Table, n_blocks: int
) -> HashFrequencies:
    """Decode the frequencies of a block's hashes from ``inbox``. ``hashes`` may be unsorted and contain duplicates."""
    inbox = inbox.sort_by("sender")
    counts, _ = unpack_binary(inbox["count"], np.uint16)
    first_locations = np.zeros(len(counts), np.uint32)
    first_locations[counts > 1], _ = unpack_binary(inbox["home"], np.uint32)
    _, key_indices = np.unique(
        _encode_routing_keys(hashes, n_blocks), return_inverse=True
    )
    return HashFrequencies(counts[key_indices], first_locations[key_indices])


def mail(recipients: np.ndarray, sender: int, **columns: pa.Array) -> pa.Table:
    senders = np.full(len(recipients), sender, np.int32)
    return pa.table(
        {"block": recipients.astype(np.int32), "sender": senders, **columns}
    )


def _salt_skewed_buckets(docs: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Salt the rows that match ``skewed_keys``, and materialize them so their new keys are stable across passes."""
    skewed, unskewed = (
        join_lookup(docs, skewed_keys, ["lot"], how, spread_by=spark_partition_id())
        for how in ("semi", "anti")
    )
    return unskewed.unionByName(
        materialize(skewed.withColumn("lot", xxhash64(monotonically_increasing_id())))
    )


def _encode_routing_keys(hashes: np.ndarray, n_blocks: int) -> np.ndarray:
    """Encode the block that counts each hash in the high 32 bits, and its key within that block in the low 32."""
    return ((hashes >> 32) * np.uint64(n_blocks) >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _emit_partial_counts(hashes: np.ndarray, block: int, n_blocks: int) -> pa.Table:
    routing_keys = _encode_routing_keys(hashes, n_blocks)
    order = np.argsort(routing_keys)
    key_offsets = run_offsets(routing_keys[order])
    unique_keys = routing_keys[order[key_offsets[:-1]]]
    sections = (
        np.minimum.reduceat(order, key_offsets[:-1]) * _SECTIONS // max(len(hashes), 1)
    )
    block_offsets = run_offsets(unique_keys >> 32)
    return mail(
        unique_keys[block_offsets[:-1]] >> 32,
        block,
        key=pack_binary(unique_keys.astype(np.uint32), block_offsets),
        count=pack_binary(
            np.minimum(np.diff(key_offsets), 2**8 - 1).astype(np.uint8), block_offsets
        ),
        section=pack_binary(sections.astype(np.uint8), block_offsets),
    )


def _merge_partial_counts(inbox: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary(inbox["key"], np.uint32)
    senders = inbox["sender"].to_numpy()
    locations = (
        senders.astype(np.int64)[lengths_to_parent_indices(np.diff(offsets))]
        * _SECTIONS
        + unpack_binary(inbox["section"], np.uint8)[0]
    )
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, unpack_binary(inbox["count"], np.uint8)[0])
    first_locations = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(first_locations, key_indices, locations)
    counts = np.minimum(totals, 2**16 - 1).astype(np.uint16)[key_indices]
    is_repeated = counts > 1
    return mail(
        senders,
        inbox["block"][0].as_py(),
        count=pack_binary(counts, offsets),
        home=pack_binary(
            first_locations[key_indices[is_repeated]].astype(np.uint32),
            lengths_to_offsets(is_repeated)[offsets],
        ),
    )


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
