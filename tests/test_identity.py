"""Test fuzzy name matching and grouping against brute-force references. All names are synthetic."""

import random
import re
from itertools import combinations, product

import pytest

from starflow.jobs.reports import reseller_identity_groups, similar_reseller_names
from starflow.model import RESELLERS
from starflow.operators import similarity
from starflow.reports.identity import business_groups, similar_names
from starflow.sources.tables import read_table
from tests.support import make_df, collect_sorted_rows


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(min(previous[j] + (x != y), previous[j + 1] + 1, costs[j] + 1))
    return costs[-1]


def fold(text):
    return (text or "").strip(" ").lower()


def brute_force_close_pairs(members, max_edits=2):
    normalized = [
        (m[0], *map(fold, m[4:7])) for m in sorted(members) if all(map(fold, m[4:7]))
    ]
    pairs = (
        (a[0], b[0], edit_distance(a[1], b[1]))
        for a, b in combinations(normalized, 2)
        if a[2:] == b[2:] and abs(len(a[1]) - len(b[1])) <= max_edits
    )
    return [pair for pair in pairs if pair[2] <= max_edits]


def brute_force_groups(members):
    groups = {m[0]: {m[0]} for m in members}
    first_by_match_key = {}
    for key, tax_id, _, _, name, _, city, _ in members:
        match_keys = [tax_id[:8]] if re.fullmatch("[0-9]{14}", tax_id) else []
        match_keys += [(fold(name), fold(city))] if fold(name) and fold(city) else []
        for match_key in match_keys:
            merged = groups[key] | groups[first_by_match_key.setdefault(match_key, key)]
            groups.update(dict.fromkeys(merged, merged))
    return sorted((*m[:2], min(groups[m[0]]), len(groups[m[0]])) for m in members)


def make_member(key, name, city="Campinas", tax_id=None):
    return (key, tax_id or f"id {key}", None, None, name, "SP", city, None)


def test_similar_reseller_names_match_brute_force(job_args):
    expected = brute_force_close_pairs(
        collect_sorted_rows(read_table(*job_args, RESELLERS))
    )
    assert (
        expected and collect_sorted_rows(similar_reseller_names(*job_args)) == expected
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_similar_names_with_skewed_cities(spark, max_edits):
    rng = random.Random(6)
    short_names = [
        "".join(letters) for n in range(5) for letters in product("aÉ😀", repeat=n)
    ]
    long_names = [
        "".join(rng.choices("abé ", k=rng.randrange(4, 8))) + " ltda me"
        for _ in range(250)
    ]
    names = [
        *short_names,
        *long_names,
        *["Same"] * 20,
        None,
        "x" * 300,
        "y" + "x" * 300,
    ]
    cities = ["A"] * 6 + [" a", "B", ""]
    members = [
        make_member(-key, name, rng.choice(cities)) for key, name in enumerate(names)
    ]

    pairs_df = similar_names(make_df(spark, members, RESELLERS.schema), max_edits)
    assert collect_sorted_rows(pairs_df) == brute_force_close_pairs(members, max_edits)


def test_common_suffix_does_not_inflate_candidate_pairs(spark, monkeypatch):
    candidate_counts = []

    def counting_join(left, right, on):
        candidate_counts.append(left.join(right, on).count())
        return left.join(right, on)

    monkeypatch.setattr(similarity, "tiled_join", counting_join)
    name_expr = "left(md5(STRING(id)), 10) || ' comercio de informatica ltda' AS text"
    names_df = spark.range(4000).selectExpr("id", "0 AS block", name_expr)
    similarity.find_similar_pairs(names_df, 2)
    assert candidate_counts[0] < 0.02 * 4000**2


def test_reseller_identity_groups_match_brute_force(job_args):
    expected = brute_force_groups(collect_sorted_rows(read_table(*job_args, RESELLERS)))
    assert collect_sorted_rows(reseller_identity_groups(*job_args)) == expected


def test_business_groups_handle_transitive_chain_and_large_company(spark):
    chain = [
        make_member(n, f"shop {(n + 1) // 2}", tax_id=f"{n // 2:08d}{n:06d}")
        for n in range(300)
    ]
    company = [make_member(n, None, tax_id=f"99999999{n:06d}") for n in range(300, 500)]
    members = [
        *chain,
        *company,
        make_member(500, " "),
        make_member(501, ""),
        make_member(502, "shop 1", None),
    ]
    assert collect_sorted_rows(
        business_groups(make_df(spark, members, RESELLERS.schema))
    ) == brute_force_groups(members)
