"""Joins that handle skewed keys.

A lookup table is broadcast if it is small enough. Otherwise the detail rows of each hot key are salted across as
many shuffle partitions as needed, and that key's lookup rows are replicated for every salt.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
)

from starload.operators.columns import unique_column_name
from starload.scratch import materialize

BROADCAST_ROW_LIMIT = 200_000
BROADCAST_WORD_LIMIT = 4_000_000
PACKED_KEYS_SCHEMA = "_word bigint, _bits bigint"

_SALTS_PER_TASK = 4
_LARGEST_SKETCH = 1_000_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Column | str,
    condition: Column | None = None,
    keys_like: DataFrame | None = None,
    narrow: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key, using a ``left``, ``inner``, ``semi`` or ``anti`` join.

    The salt is derived from ``spread_by``, which should vary within a join key. Hot key detection requires an extra
    scan of the keys in ``df``; if that is expensive, pass a plain table with the same hot keys as ``keys_like``.
    If ``narrow`` is set, the lookup is materialized and its rows are counted; otherwise its size is estimated.
    """
    lookup, is_small = (
        _materialize_and_check_size(lookup, BROADCAST_ROW_LIMIT)
        if narrow
        else (lookup, _fits_broadcast(lookup))
    )
    if is_small:
        return salted_join(
            df,
            broadcast(lookup),
            keys,
            how,
            hot={},
            spread_by=spread_by,
            condition=condition,
        )
    if how == "inner":
        # Spark's size estimate ignores rows added by an explode, so prevent it from broadcasting the detail rows.
        df = df.hint("merge")
    hot_keys = find_hot_keys(df if keys_like is None else keys_like, keys)
    return salted_join(
        df, lookup, keys, how, hot=hot_keys, spread_by=spread_by, condition=condition
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to its salt count, a power of two that scales with the key's frequency.

    A key is hot if it fills more than half an average task. This bounds the number of hot keys at twice the number
    of shuffle partitions, and the total number of salts at eight times that number.
    """
    num_partitions = get_shuffle_partitions(df)
    sketch_size = min(16 * num_partitions, _LARGEST_SKETCH)
    sketch = expr(
        f"approx_top_k(key, {min(2 * num_partitions, sketch_size)}, {sketch_size})"
    )
    row_count, top_keys = (
        df.select(expr(_key_hash(keys)).alias("key")).agg(F.count("*"), sketch).first()
    )
    tasks_per_key = {key: count * num_partitions / row_count for key, count in top_keys}
    return {
        key: 2 ** ceil(log2(_SALTS_PER_TASK * tasks))
        for key, tasks in tasks_per_key.items()
        if tasks > 0.5
    }


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    hot: Mapping[int, int],
    spread_by: Column | str,
    condition: Column | None = None,
) -> DataFrame:
    """Join like :func:`join_lookup`, using precomputed ``hot`` keys from :func:`find_hot_keys`.

    ``hot`` only affects partitioning, never the join result.
    """
    salt_cols = [unique_column_name(df, "_salt")] if hot else []
    for salt_col in salt_cols:
        num_salts = _salt_count(keys, hot)
        df = df.withColumn(salt_col, pmod(F.hash(spread_by), num_salts))
        lookup = lookup.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    aliases = {
        key: unique_column_name(df, f"_lookup_{key}") for key in [*keys, *salt_cols]
    }
    join_conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *salt_cols, *aliases.values()
    )


def pack_keys(df: DataFrame, key: str) -> DataFrame:
    """Pack integer keys into a bitmap of 64-bit words, which compresses sequential IDs by a factor of 64."""
    return df.groupBy(_word(key).alias("_word")).agg(
        bit_or(_bit_mask(key)).alias("_bits")
    )


def anti_join_keys(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose unique integer ``key`` is not in ``other``."""
    return anti_join_packed_keys(df, pack_keys(other, key), key)


def anti_join_packed_keys(df: DataFrame, packed_keys: DataFrame, key: str) -> DataFrame:
    """Anti-join like :func:`anti_join_keys`, against any union of :func:`pack_keys` results."""
    bitmap = packed_keys.groupBy("_word").agg(bit_or("_bits").alias("_bits"))
    return df.join(bitmap, _is_key_in_bitmap(key), "left_anti")


def with_keys(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose unique integer ``key`` is in ``other`` (a semi-join).

    ``df`` is not shuffled as long as the keys of ``other`` are small enough to broadcast, directly or as a bitmap.
    """
    if _fits_broadcast(keys_df := other.select(key)):
        return df.join(broadcast(keys_df), key, "left_semi").select(df.columns)
    return df.join(
        broadcast_if_small(pack_keys(keys_df, key), BROADCAST_WORD_LIMIT),
        _is_key_in_bitmap(key),
        "left_semi",
    )


def null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with null-safe equality, so null keys match each other as they do in a ``groupBy``."""
    aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, "left").drop(
        *aliases.values()
    )


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it has at most ``row_limit`` rows."""
    lookup, is_small = _materialize_and_check_size(df, row_limit)
    return broadcast(lookup) if is_small else lookup


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step with high fan-out.

    Adaptive query execution sizes tasks by their input and would otherwise coalesce these rows into a few tasks.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _word(key: str) -> Column:
    return shiftright(col(key).cast("bigint"), 6)


def _bit_mask(key: str) -> Column:
    return expr(f"shiftleft(1L, int(`{key}` & 63))")


def _is_key_in_bitmap(key: str) -> Column:
    return (_word(key) == col("_word")) & (col("_bits").bitwiseAND(_bit_mask(key)) != 0)


def _materialize_and_check_size(
    df: DataFrame, row_limit: int
) -> tuple[DataFrame, bool]:
    observation = Observation()
    materialized = materialize(df.observe(observation, F.count("*").alias("rows")))
    return materialized, observation.get["rows"] <= row_limit


def _key_hash(keys: Sequence[str]) -> str:
    # Cast to string before hashing, so both sides agree on the hot keys even if one uses a wider integer type.
    return f"xxhash64({', '.join(f'string(`{key}`)' for key in keys)})"


def _salt_count(keys: Sequence[str], hot: Mapping[int, int]) -> Column:
    hashes_by_count = {
        count: ", ".join(f"{key}L" for key in hot if hot[key] == count)
        for count in set(hot.values())
    }
    cases = " ".join(
        f"WHEN {_key_hash(keys)} IN ({hashes}) THEN {count}"
        for count, hashes in hashes_by_count.items()
    )
    return expr(f"CASE {cases} ELSE 1 END")


def _fits_broadcast(df: DataFrame) -> bool:
    """Spark's own size test: the planner's estimate against ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
