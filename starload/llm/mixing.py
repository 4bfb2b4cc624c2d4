"""Sampling a corpus to target shares of tokens along several dimensions at once, with built-in functions only.

Tokens are summed per *cell*: one combination of, say, source, language and topic. Iterative proportional fitting
(Deming and Stephan, 1940) then scales the cells' weights to each dimension's targets in turn until they settle. A
cell's weight, capped at 1, is the probability that each of its documents is drawn.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    create_map,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    signum,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from starload.operators.columns import unique_column_name
from starload.operators.joins import join_lookup
from starload.scratch import Iteration

SAMPLE_FRACTION = 0.5
MAX_ITERATIONS = 30
TOLERANCE = 0.002
N_TOPICS = 8

_TOPIC_WORD_BYTES = 8
_CELLS_PER_TASK = 500_000
_HASH_BUCKETS = 2**53
# A value that cannot reach its target would otherwise be scaled up until it overflows.
_MAX_WEIGHT = 1e12

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SmoothedTarget:
    """Targets in proportion to a power of each value's tokens: 1 keeps the shares, and 0 makes them equal."""

    exponent: float


Target = SmoothedTarget | Mapping[object, float]

DEFAULT_TARGETS = {
    "source": SmoothedTarget(0.0),
    "lang": SmoothedTarget(0.7),
    "topic": SmoothedTarget(0.5),
}


def word_count(text: Column | str) -> Column:
    """The words between ASCII white space, as a stand-in for tokens. A null text has none."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def minhash_topic(text: Column | str, n_topics: int = N_TOPICS) -> Column:
    """A topic for corpora that have none: the least hash among a text's long words, reduced to ``n_topics`` values.

    The more long words two texts share, the likelier they get the same topic. Null if there is no long word.
    """
    words = split(text, " ")
    hashes = transform(
        words,
        lambda word: when(octet_length(word) >= _TOPIC_WORD_BYTES, xxhash64(word)),
    )
    return pmod(array_min(hashes), lit(n_topics)).cast("int")


def rake(
    docs: DataFrame,
    targets: Mapping[str, Target],
    tokens: Column | str,
    keep_share: float = SAMPLE_FRACTION,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Each ``cell`` (a struct of the dimensions) with its ``tokens`` and its calibrated ``probability``.

    ``targets`` gives each dimension's column its weights by value, in any scale, or a :class:`Smoothed` rule. The
    expected sample has ``keep_share`` of all tokens. Fitting ends once a sweep moves less than ``tolerance`` of them.

    Null is a value like any other. A value without a weight gets probability 0, and a weight without tokens is
    ignored. A value too small for its target is kept whole, never repeated. Null or negative tokens count as 0.
    """
    size = greatest(tokens, lit(0)).cast("double")
    cells = docs.select(struct(*targets).alias("cell"), size.alias("tokens"))
    state = Iteration()
    cells = state.advance(cells.groupBy("cell").agg(F.sum("tokens").alias("tokens")))
    n_cells, n_tokens = cells.agg(count("*"), F.sum("tokens")).first()
    # There are far fewer cells than documents, so the sweeps get their own number of tasks.
    budget = keep_share * (n_tokens or 0.0)
    tasks = n_cells // _CELLS_PER_TASK + 1
    cells = state.advance(cells.coalesce(tasks)).coalesce(tasks)
    fitted = cells.withColumn("weight", lit(float(keep_share)))
    for number, (dimension, target) in enumerate(targets.items()):
        fitted = _join_marginal(
            fitted, dimension, _compute_token_targets(cells, dimension, target, budget)
        )
        fitted = fitted.withColumnRenamed("goal", f"goal_{number}")

    probability = least("weight", lit(1.0))
    fitted = state.advance(fitted)
    for _ in range(max_sweeps):
        fitted = fitted.coalesce(tasks).withColumn("before", probability)
        moved = Observation()
        for number, dimension in enumerate(targets):
            margin = _compute_marginal(
                fitted, dimension, F.sum(col("tokens") * probability).alias("expected")
            )
            factor = coalesce(
                try_divide(f"goal_{number}", "expected"), signum(f"goal_{number}")
            )
            scaled = least(col("weight") * factor, lit(_MAX_WEIGHT))
            fitted = (
                _join_marginal(fitted, dimension, margin)
                .withColumn("weight", scaled)
                .drop("expected")
            )
        change = F.sum(col("tokens") * F.abs(probability - col("before"))).alias(
            "tokens"
        )
        fitted = state.advance(fitted.observe(moved, change))
        if not budget or moved.get["tokens"] <= tolerance * budget:
            break
    else:
        log.warning(
            "The mixture has not settled after %d sweeps; its targets may conflict",
            max_sweeps,
        )
    return fitted.select("cell", "tokens", probability.alias("probability"))


def sample_mixture(
    docs: DataFrame, cells: DataFrame, seed: int = 0, identity: Column | str = "doc_id"
) -> DataFrame:
    """Draw each row with the probability that :func:`rake` gave its cell. Adds or replaces ``probability``.

    The draw is a hash of ``identity`` and ``seed``, so it repeats exactly after a lost executor. Rows of one cell
    with the same identity, or all without one, stay or go together. An empty table gives an empty sample.
    """
    cell = unique_column_name(docs, "cell")
    keyed = docs.withColumn(cell, struct(*cells.schema["cell"].dataType.names)).drop(
        "probability"
    )
    chances = cells.select(col("cell").alias(cell), "probability")
    lot = (
        pmod(xxhash64(lit("mixture"), lit(seed), identity), lit(_HASH_BUCKETS))
        / _HASH_BUCKETS
    )
    return (
        join_lookup(keyed, chances, [cell], spread_by=identity)
        .filter(lot < col("probability"))
        .drop(cell)
    )


def mix_documents(
    docs: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    keep_share: float = SAMPLE_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Rake and sample a corpus that has neither token counts nor topics.

    Adds or replaces ``n_tokens`` (by :func:`word_count`), ``topic`` (by :func:`vocabulary_topic`) and
    ``probability``. Null and empty texts have no tokens and no topic. The texts are read twice, and are not shuffled
    as long as the cells pass the size test for a broadcast. A row is drawn by its id or, lacking one, by its text.
    """
    profiled = docs.withColumns(
        {"topic": minhash_topic("text"), "n_tokens": word_count("text")}
    )
    identity = struct("doc_id", when(col("doc_id").isNull(), col("text")))
    return sample_mixture(
        profiled, rake(profiled, targets, "n_tokens", keep_share), seed, identity
    )


def _compute_marginal(cells: DataFrame, dimension: str, total: Column) -> DataFrame:
    return cells.groupBy(col("cell")[dimension].alias("value")).agg(total)


def _join_marginal(cells: DataFrame, dimension: str, margin: DataFrame) -> DataFrame:
    return cells.join(
        margin, col("cell")[dimension].eqNullSafe(col("value")), "left"
    ).drop("value")


def _compute_token_targets(
    cells: DataFrame, dimension: str, target: Target, budget: float
) -> DataFrame:
    """The tokens that each value of a dimension should have in the sample."""
    if isinstance(target, SmoothedTarget):
        weight = F.pow("tokens", target.exponent)
    else:
        # Values are looked up as text, which lets one mapping serve a column of any type.
        named = [
            lit(part).cast("string")
            for entry in target.items()
            if entry[0] is not None
            for part in entry
        ]
        listed = (
            try_element_at(create_map(*named), col("value").cast("string"))
            if named
            else lit(None)
        )
        weight = when(col("value").isNull(), target.get(None, 0.0)).otherwise(
            listed.cast("double")
        )
    margin = _compute_marginal(cells, dimension, F.sum("tokens").alias("tokens"))
    margin = margin.withColumn(
        "weight", coalesce(when(col("tokens") > 0, weight), lit(0.0))
    )
    total = margin.agg(F.sum("weight")).first()[0]
    return margin.select(
        "value", (col("weight") * (budget / total if total else 0.0)).alias("goal")
    )
