"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Both sides are normalised to *templates*, which replace those three token types with typed placeholders. Sliding
windows over the templates are matched with a hash join. Matches at the same offset between a document and an item
form an *alignment*, which is valid only if it fills the item's slots consistently. Plain lower-case windows are also
joined, because a change of case affects name detection and could otherwise hide a copy. Only built-in Spark
functions are used.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starload.llm.texts import select_id_and_text
from starload.operators.joins import BROADCAST_WORD_LIMIT, join_lookup
from starload.scratch import materialize

WINDOW_TOKENS = 8
MIN_FIXED_WORDS = 4
MIN_TOKENS = 13
MIN_COVERAGE = 0.5
MAX_BROADCAST_WINDOWS = 1_000_000

# Units of length, mass, volume, time, money and proportion. Plurals with a trailing "s" also match.
UNIT_WORDS = (
    "millimeter",
    "millimetre",
    "centimeter",
    "centimetre",
    "meter",
    "metre",
    "kilometer",
    "kilometre",
    "yard",
    "mile",
    "milligram",
    "gram",
    "kilogram",
    "ounce",
    "pound",
    "ton",
    "tonne",
    "milliliter",
    "millilitre",
    "liter",
    "litre",
    "cup",
    "pint",
    "quart",
    "gallon",
    "second",
    "minute",
    "hour",
    "day",
    "week",
    "month",
    "year",
    "cent",
    "dollar",
    "euro",
    "rupee",
    "peso",
    "degree",
)
# Abbreviations of units, and units without a regular plural.
UNIT_SYMBOLS = (
    "mm",
    "cm",
    "m",
    "km",
    "inch",
    "inches",
    "foot",
    "feet",
    "ft",
    "yd",
    "mph",
    "kph",
    "mg",
    "g",
    "kg",
    "oz",
    "lb",
    "lbs",
    "ml",
    "l",
    "gal",
    "sec",
    "min",
    "h",
    "hr",
    "hrs",
    "usd",
    "eur",
    "gbp",
    "yen",
    "percent",
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

_TOKEN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++){0,6}"
_KEYS_PER_BLOOM_WORD = 4
# Each key sets four bits in one 64-bit word of the Bloom filter, at positions taken from the key's top 24 bits.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in range(40, 64, 6)
)


def template(text: Column | str) -> Column:
    """Tokenize and lower-case ``text``, replacing numbers, units and capitalised words with placeholders."""
    tokens = _tokenize(text)
    return zip_with(
        tokens, transform(tokens, lambda token: lower(token)), _canonicalize_token
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_TOKENS,
    min_tokens: int = MIN_TOKENS,
    min_coverage: float = MIN_COVERAGE,
    broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Match documents to the items of ``benchmark`` (``item_id``, ``text``) that they contain.

    A pair matches if its consistent alignments cover at least ``min_tokens`` of the item's tokens, or a
    ``min_coverage`` fraction of them. Returns ``doc_id``, ``item_id``, ``n_tokens``, ``coverage`` and
    ``reparameterised`` (whether any slot value differs). A benchmark with at most ``broadcast_windows`` windows is
    broadcast, so only matches are shuffled. Otherwise, document windows are pre-filtered with
    :func:`apply_bloom_filter` and joined to it with hot keys salted.

    An alignment needs ``MIN_FIXED_WORDS`` fixed words across all its windows. A word is fixed if it is not a
    placeholder, or is capitalised and unchanged, like the "Who" of a question. Null, empty and very short texts never
    match. An item shorter than the window must occur in full. Texts are never truncated. Documents with a null id are
    skipped. Rows that share an id are aligned separately and aggregated as one document. Items are deduplicated.
    """
    min_fixed = min(MIN_FIXED_WORDS, window_size)
    item_windows = _build_item_windows(benchmark, window_size).filter(
        col("item_tokens") >= min_fixed
    )
    item_windows = materialize(
        item_windows.withColumnRenamed("position", "item_position")
    )
    n_windows, widths = item_windows.agg(count("*"), collect_set("width")).first()
    texts = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("digest", xxhash64("text"))
    )
    values = F.slice("words", col("position") + 1, window_size).alias("values")
    doc_windows = _build_token_windows(
        texts, window_size, lit(sorted(widths) or [window_size])
    )
    doc_windows = doc_windows.select("doc_id", "digest", "position", "key", values)
    if n_windows <= broadcast_windows:
        window_matches = doc_windows.join(broadcast(item_windows), "key")
    else:
        candidates = materialize(
            apply_bloom_filter(doc_windows, item_windows, n_windows)
        )
        window_matches = join_lookup(
            candidates,
            item_windows,
            ["key"],
            "inner",
            spread_by=struct("doc_id", spark_partition_id()),
        )

    def bind_slot(slot: Column) -> Column:
        return struct(
            slot.kind.alias("kind"),
            slot.value.alias("was"),
            get("values", slot.offset).alias("now"),
        )

    def is_parameter(slot: Column) -> Column:
        return ~_is_name(slot) | (slot.value != get("values", slot.offset))

    match_keys = ["doc_id", "item_id", "item_digest", "item_tokens"]
    covered_positions = sequence(
        "item_position", col("item_position") + col("width") - 1
    )
    parameter_positions = transform(
        F.filter("slots", is_parameter), lambda slot: col("item_position") + slot.offset
    )
    alignments = (
        window_matches.withColumns(
            {
                "covered": covered_positions,
                "parameters": parameter_positions,
                "slots": transform("slots", bind_slot),
            }
        )
        .groupBy(
            *match_keys, "digest", "is_template", col("position") - col("item_position")
        )
        .agg(
            *(
                _collect_array_union(name).alias(name)
                for name in ("covered", "parameters", "slots")
            )
        )
        .filter(size("covered") - size("parameters") >= min_fixed)
    )
    has_changed_slot = exists("slots", lambda slot: slot.was != slot.now)
    return (
        alignments.filter(_is_consistent(col("slots")))
        .groupBy(*match_keys)
        .agg(
            size(_collect_array_union("covered")).alias("n_tokens"),
            bool_or(has_changed_slot).alias("reparameterised"),
        )
        .withColumn("coverage", col("n_tokens") / col("item_tokens"))
        .filter((col("n_tokens") >= min_tokens) | (col("coverage") >= min_coverage))
        .select("doc_id", "item_id", "n_tokens", "coverage", "reparameterised")
    )


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and a summary of ``matches`` for each input row.

    The summary holds ``n_items``, the maximum ``coverage``, whether any match is ``reparameterised``, and the sorted
    ``item_ids``. Unmatched rows, including all rows with a null id, default to false, 0, 0, false and an empty array.
    """
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.max("coverage").alias("coverage"),
        bool_or("reparameterised").alias("reparameterised"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return join_lookup(
        docs.select("doc_id"),
        materialize(match_stats),
        ["doc_id"],
        spread_by=spark_partition_id(),
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def apply_bloom_filter(df: DataFrame, lookup: DataFrame, n_keys: int) -> DataFrame:
    """Pre-filter ``df``, without shuffling it, to rows whose hash ``key`` may be in ``lookup`` (``n_keys`` rows).

    Uses a blocked Bloom filter of at most ``BROADCAST_WORD_LIMIT`` words. There are no false negatives, and below
    that size limit the false positive rate is about 0.5%.
    """
    n_words = min(max(ceil(n_keys / _KEYS_PER_BLOOM_WORD), 1), BROADCAST_WORD_LIMIT)
    word_index = pmod("key", lit(n_words))
    mask = expr(_BLOOM_MASK_SQL)
    bloom_filter = lookup.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    # Use an inner join: Spark would push a semi join below the projection and recompute the key for each reference.
    might_contain = (word_index == col("sieve_word")) & (
        col("sieve_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain).select(df.columns)


def _tokenize(text: Column | str) -> Column:
    # Normalise "ß" first: upper-casing turns it into "SS", which lower-casing does not reverse.
    return regexp_extract_all(replace(text, lit("ß"), lit("ss")), lit(_TOKEN), 0)


def _canonicalize_token(token: Column, lowered: Column) -> Column:
    # Tokens are either words or numbers. Digits sort before ":" and all letters sort after it.
    return (
        when(token < ":", NUMBER)
        .when(
            lowered.isin(
                *UNIT_SYMBOLS, *UNIT_WORDS, *(f"{word}s" for word in UNIT_WORDS)
            ),
            UNIT,
        )
        .when((token != lowered) & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), NAME)
        .otherwise(lowered)
    )


def _hash_tokens(tokens: Column | str) -> Column:
    return transform(tokens, lambda token: xxhash64(token))


def _build_token_windows(
    texts: DataFrame, window_size: int, widths: Column
) -> DataFrame:
    """Explode texts into plain and template windows of each of the ``widths``, with a ``position`` and join ``key``.

    ``words`` holds the hashes of the lower-case tokens. ``form`` holds either those or the template's token hashes.
    """
    position = col("position")
    width = col("width")
    last_start = size("words") - width
    window_hashes = (
        when(width > offset, get("form", position + offset))
        for offset in range(window_size)
    )
    forms = array(
        "words", _hash_tokens(zip_with("tokens", "lowered", _canonicalize_token))
    )
    return (
        texts.withColumn("tokens", _tokenize("text"))
        .withColumn("lowered", transform("tokens", lambda token: lower(token)))
        .withColumn("words", _hash_tokens("lowered"))
        .select("*", posexplode(forms).alias("is_template", "form"))
        .withColumn("width", explode(widths))
        .withColumn(
            "position", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumn("key", xxhash64("is_template", *window_hashes))
    )


def _build_item_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Build the token windows of each benchmark item, with their slots. Values are hashed to bound the row size."""

    def build_slot(offset: Column) -> Column:
        token_index = col("position") + offset
        return struct(
            offset.alias("offset"),
            get("form", token_index).alias("kind"),
            get("words", token_index).alias("value"),
        )

    slots = F.filter(
        transform(sequence(lit(0), col("width") - 1), build_slot),
        lambda slot: slot.kind != slot.value,
    )
    items = benchmark.select("item_id", col("text").cast("string")).distinct()
    return (
        _build_token_windows(
            items,
            window_size,
            array(greatest(least(size("words"), lit(window_size)), lit(1))),
        )
        .withColumns(
            {
                "item_digest": xxhash64("text"),
                "item_tokens": size("words"),
                "slots": slots,
            }
        )
        .select(
            "key",
            "item_id",
            "item_digest",
            "item_tokens",
            "is_template",
            "position",
            "width",
            "slots",
        )
    )


def _collect_array_union(array_col: str) -> Column:
    return array_distinct(flatten(collect_set(array_col)))


def _is_name(slot: Column) -> Column:
    return slot.kind == xxhash64(lit(NAME))


def _is_consistent(slots: Column) -> Column:
    """Check that each item value maps to a single replacement and that distinct names remain distinct."""

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    name_slots = F.filter(slots, _is_name)
    return all_distinct(slots.was) & all_distinct(name_slots.now)
