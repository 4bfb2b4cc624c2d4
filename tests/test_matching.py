"""Tests for account matching. All names and contact details are synthetic."""

from itertools import combinations

from starload.matching.accounts import group_by_contact, match_names
from tests.support.results import collect_tuples
from tests.support.rows import table


def test_contact_grouping_is_transitive_and_ignores_placeholders():
    contacts = [
        (" A@Post.example", None),
        ("a@post.example", "+999 00 00 01"),
        (None, "999000001"),
        ("N/A", "00 00"),
        ("N/A", "00 00"),
    ]
    customers_df = table(
        "dim_clients",
        *({"email": email, "telephone": telephone} for email, telephone in contacts)
    )
    assert collect_tuples(group_by_contact(customers_df)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_name_matching_requires_same_postcode_and_at_most_two_edits():
    rows = [
        ("Brumel", "1"),
        (" BRUMELLE", "1"),
        ("Brumelles", "1"),
        ("Brumel", "2"),
        ("Brume", "1"),
        ("Brumel", ""),
    ]
    customers_df = table(
        "dim_clients",
        *({"nom": name, "code_postal": postcode} for name, postcode in rows)
    )
    assert collect_tuples(match_names(customers_df)) == [(1, 2, "1", 2), (2, 3, "1", 1)]


def test_chunked_name_matching_returns_each_pair_once():
    names = dict(enumerate(["Léo Tarvin"] * 20 + ["Léa Tarvin"] * 9, start=1))
    customers_df = table(
        "dim_clients", *({"nom": name, "code_postal": "1"} for name in names.values())
    )
    expected = [
        (a, b, "1", int(names[a] != names[b])) for a, b in combinations(names, 2)
    ]
    assert collect_tuples(match_names(customers_df, chunk_size=2)) == expected
