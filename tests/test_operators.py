"""Tests for the generic operators against brute-force implementations on small random inputs."""

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations, pairwise, permutations
from random import Random

import pytest
from pyspark.sql.functions import col, desc

from starload.operators import cooccurrence
from starload.operators.columns import (
    cast_columns,
    drop_null_required,
    fill_defaults,
    fill_unknown_keys,
    project_to_schema,
)
from starload.operators.compare import diff_by_key
from starload.operators.components import connected_components
from starload.operators.cooccurrence import (
    find_frequent_pairs,
    page_rank,
    count_partners,
)
from starload.operators.dedup import keep_first, keep_last
from starload.operators.edit_distance import find_similar_texts
from starload.operators.joins import (
    join_lookup,
    find_hot_keys,
    null_safe_left_join,
    with_keys,
    anti_join_keys,
)
from starload.operators.running import add_running_totals
from starload.operators.upsert import merge_batches, prepare_upsert_rows
from starload.operators.versions import versions
from tests.support.results import sort_rows, collect_tuples
from tests.support.rows import make_df
from tests.support.sessions import NO_BROADCAST_CONF, configured


class TestColumns:
    def test_only_null_counts_as_missing(self):
        df = make_df("name string, price double", [("", float("inf")), (None, 1.0)])
        assert collect_tuples(drop_null_required(df, "name", "price", "absent")) == [
            ("", float("inf"))
        ]

    def test_filling_nulls_preserves_column_types(self):
        df = make_df("owner bigint, price decimal(10,2)", [(None, None)])
        filled_df = fill_defaults(
            fill_unknown_keys(df, "owner", "absent"), {"price": 0}
        )
        assert (filled_df.dtypes, collect_tuples(filled_df)) == (df.dtypes, [(-1, 0)])

    def test_projection_renames_drops_and_adds_columns(self):
        projected_df = project_to_schema(
            make_df("extra int, id int", [(1, 2)]),
            {"key": "int", "day": "date"},
            {"id": "key"},
        )
        assert (projected_df.dtypes, collect_tuples(projected_df)) == (
            [("key", "int"), ("day", "date")],
            [(2, None)],
        )

    def test_casts_return_null_for_invalid_or_out_of_range_values(self):
        df = make_df(
            "n string, p string, d string, b string",
            [("42.0", "1.5", "5/3/2026", "true"), ("3e9", *"xyz")],
        )
        cast_df = cast_columns(
            df, {"n": "int", "p": "decimal(10,2)", "d": "date", "b": "boolean"}
        )
        assert collect_tuples(cast_df) == [
            (None,) * 4,
            (42, Decimal("1.50"), date(2026, 3, 5), True),
        ]


class TestKeyedRows:
    def test_deduplication_respects_order_column(self):
        df = make_df(
            "key int, place int", [(1, 5), (1, 2), (1, 9), (None, 3), (None, 4)]
        ).repartition(3)
        assert collect_tuples(keep_first(df, ["key"], "place")) == [(None, 3), (1, 2)]
        assert collect_tuples(keep_last(df, ["key"], "place")) == [(None, 4), (1, 9)]

    def test_upsert_overwrites_with_nulls_and_preserves_specified_columns(self):
        schema = "key int, value string, since int"
        existing_df = make_df(schema, [(1, "a", 5), (2, "b", 5)])
        incoming_df = make_df(schema, [(2, None, 1), (3, "c", 1)])
        upsert_df = prepare_upsert_rows(incoming_df, existing_df, "key", ["since"])
        assert collect_tuples(upsert_df) == [(2, None, 5, True), (3, "c", 1, False)]

    def test_merge_batches_keeps_latest_row_including_nulls(self):
        df = make_df(
            "key int, batch int, value string, since int",
            [(1, 1, "a", 1), (1, 2, None, 2), (2, 1, "b", 1)],
        )
        assert collect_tuples(merge_batches(df, "key", "batch", ["since"])) == [
            (1, 2, None, 1),
            (2, 1, "b", 1),
        ]

    def test_reverted_value_starts_new_version_but_snapshot_gap_does_not(self):
        snapshots_df = make_df(
            "key int, time int, value string",
            [(1, 1, None), (1, 3, None), (1, 4, ""), (1, 5, None)],
        )
        assert collect_tuples(versions(snapshots_df, "key", "time", ["value"])) == [
            (1, 1, 1, 4, False, None),
            (1, 2, 4, 5, False, ""),
            (1, 3, 5, None, True, None),
        ]

    def test_diff_distinguishes_null_rows_from_missing_rows(self):
        schema = "key int, a string, b string"
        old_df = make_df(schema, [(1, None, None), (2, None, "x"), (3, None, "x")])
        new_df = make_df(schema, [(2, None, "x"), (3, "", "X"), (4, None, None)])
        assert collect_tuples(
            diff_by_key(old_df, new_df, ["key"], "ab"), "key", "changed_fields"
        ) == [(1, ""), (3, "a,b"), (4, "")]


class TestJoins:
    @pytest.fixture
    def rows(self):
        rng = Random(1)
        keys = [rng.choice([7, None, rng.randrange(400)]) for _ in range(900)]
        return make_df("id int, key int", enumerate(keys))

    @pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
    def test_salted_join_matches_unsalted_join(self, rows, how):
        lookup_df = make_df(
            "key bigint, value int",
            [(7, -1), (None, -2), *((key, key) for key in range(1, 400, 2))],
        )
        with configured(NO_BROADCAST_CONF):
            joined_df = join_lookup(rows, lookup_df, ["key"], how, spread_by="id")
            assert collect_tuples(joined_df) == collect_tuples(
                rows.join(lookup_df, "key", how), *joined_df.columns
            )

    def test_hot_keys_are_detected_and_count_is_bounded(self, rows):
        hot_keys = find_hot_keys(rows, ["key"])
        assert set(find_hot_keys(make_df("key int", [(7,), (None,)]), ["key"])) <= set(
            hot_keys
        )
        assert len(hot_keys) <= 100

    def test_bitmap_joins_handle_word_boundaries_and_negative_keys(self):
        keys = [*range(-130, 130), 2**63 - 1, 2**63 - 2, -(2**63)]
        lookup_keys = [None, 63, 63, *Random(6).sample(keys, 150)]
        df, lookup_df = (
            make_df("key bigint", [(key,) for key in side])
            for side in (keys, lookup_keys)
        )
        assert collect_tuples(anti_join_keys(df, lookup_df, "key")) == [
            (key,) for key in sorted(set(keys) - set(lookup_keys))
        ]
        with configured(NO_BROADCAST_CONF):
            assert collect_tuples(with_keys(df, lookup_df, "key")) == [
                (key,) for key in sorted(set(keys) & set(lookup_keys))
            ]

    def test_null_safe_join_matches_null_keys(self):
        joined_df = null_safe_left_join(
            make_df("key int", [(None,), (1,)]),
            make_df("key int, size int", [(None, 5)]),
            ["key"],
        )
        assert collect_tuples(joined_df) == [(None, 5), (1, None)]


@pytest.mark.parametrize("groups", [[], ["label"]])
def test_running_totals_across_range_partitions(groups):
    rng = Random(2)
    rows = [
        (rng.choice(["hot", "hot", None, f"g{n % 40}"]), n, rng.choice([None, -3, 5]))
        for n in range(300)
    ]
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        source_df = make_df("label string, place int, value int", rows)
        totals = collect_tuples(
            add_running_totals(
                source_df, [desc("place")], {"value": col("value")}, groups
            )
        )

    def sum_preceding(label, cutoff):
        return sum(
            value or 0
            for row_label, position, value in rows
            if position > cutoff and (row_label == label or not groups)
        )

    assert totals == sort_rows(
        (*row, sum_preceding(row[0], row[1]), sum_preceding(row[0], -1)) for row in rows
    )


def test_connected_components_on_chain_star_and_random_graphs():
    rng = Random(3)
    chain_edges = list(pairwise(rng.sample(range(100), 100)))
    star_edges = [(299, leaf) for leaf in range(200, 299)]
    random_edges = [
        (rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)
    ]
    edges = [*chain_edges, *star_edges, *star_edges, *random_edges, (600, 600)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in sorted(components.items())
        if node != min(component)
    ]
    assert (
        collect_tuples(connected_components(make_df("a bigint, b bigint", edges)))
        == expected
    )


def compute_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize(("max_edits", "crowded_bucket"), [(1, 3), (2, 12), (2, 1_000)])
def test_find_similar_texts_returns_each_pair_once(max_edits, crowded_bucket):
    rng = Random(4)
    words = ("".join(rng.choices("aé😀", k=rng.randrange(7))) for _ in range(200))
    texts = {(rng.choice("xy"), rng.choice(["", "marie "]) + word) for word in words}
    matches = find_similar_texts(
        make_df("block string, text string", texts), max_edits, crowded_bucket
    ).collect()
    expected = [
        (block, left, right, distance)
        for (block, left), (other_block, right) in combinations(sorted(texts), 2)
        if block == other_block
        and (distance := compute_edit_distance(left, right)) <= max_edits
    ]
    assert (
        sorted((block, *sorted(pair), distance) for block, *pair, distance in matches)
        == expected
    )


@pytest.mark.parametrize("block_size", [4, 128], ids=["large baskets", "small baskets"])
class TestBaskets:
    @pytest.fixture
    def baskets(self):
        rng = Random(5)
        sizes = [1, 30, 25, 12, *rng.choices(range(1, 7), k=40)]
        return [[99], *(rng.sample(range(36), size) for size in sizes)]

    @pytest.fixture
    def memberships(self, baskets):
        rows = [
            (basket_id, item, len(basket))
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ]
        return make_df("basket bigint, item bigint, size bigint", rows)

    @pytest.fixture
    def weights(self, baskets):
        return Counter(pair for basket in baskets for pair in permutations(basket, 2))

    def test_frequent_pairs(self, memberships, weights, block_size):
        expected = sorted(
            (*pair, count)
            for pair, count in weights.items()
            if pair[0] < pair[1] and count >= 3
        )
        assert (
            collect_tuples(find_frequent_pairs(memberships, 3, block_size)) == expected
        )

    def test_partner_counts(self, memberships, weights, block_size):
        assert dict(count_partners(memberships, block_size).collect()) == Counter(
            item for item, _ in weights
        )

    @pytest.mark.parametrize(
        "links_per_task", [1, cooccurrence.LINKS_PER_TASK], ids=["salted", "plain"]
    )
    def test_page_rank(
        self, memberships, weights, block_size, links_per_task, monkeypatch
    ):
        monkeypatch.setattr(cooccurrence, "LINKS_PER_TASK", links_per_task)
        out_weights = Counter(item for item, _ in weights.elements())
        scores = dict.fromkeys(out_weights, 1 / len(out_weights))
        for _ in range(11):
            contributions = Counter()
            for (item, neighbour), weight in weights.items():
                contributions[neighbour] += scores[item] * weight / out_weights[item]
            scores = {
                item: 0.15 / len(out_weights) + 0.85 * contributions[item]
                for item in out_weights
            }
        assert dict(
            page_rank(memberships, 11, 0.85, block_size).collect()
        ) == pytest.approx(scores, rel=1e-9)
