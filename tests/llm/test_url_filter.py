"""Tests for URL filtering with site rules and mined token rules. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from starloom.llm.queries import SITE_RULES
from starloom.llm.url_filter import (
    MiningConfig,
    TokenRule,
    classify_urls,
    mine_token_rules,
)
from tests.llm.corpus import with_conflicting_columns
from tests.samples import table
from tests.support import rows_of

EXAMPLES_SCHEMA = "url string, bad boolean"


def test_uses_longest_matching_site_rule_and_falls_back_to_token_rules(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("free.org/bets", "", "", None, "allow"),
        ("http://a.com", "a.com", "", None, "allow"),
        (
            "http://free.com/bets?u=x://example.com/en/",
            "free.com",
            "/bets",
            "com/",
            "allow",
        ),
        (
            "HTTP://É.Example.COM/en/X#y",
            "É.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "s://m.www.example.com/en/\n",
            "m.www.example.com",
            "/en/\n",
            "www.example.com/en/",
            "allow",
        ),
        ("s://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("s://net/es/", "net", "/es/", "net/es/", "block"),
        ("s://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("s://a.net/ES/", "a.net", "/ES/", None, "allow"),
        ("s://Free.org/bets?" + "x" * 99_999, "free.org", "/bets", None, "block"),
        ("s://bets.org/free", "bets.org", "/free", None, "allow"),
    ] * 2
    pages_df = with_conflicting_columns(
        table(spark, "page_id int, url string", enumerate(case[0] for case in cases))
    )
    result_df = classify_urls(
        pages_df, SITE_RULES, [TokenRule(("host:free", "path:bets"), 1.0, 1.0)]
    )
    assert [
        row[1:]
        for row in rows_of(
            result_df, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == cases
    assert classify_urls(pages_df.limit(0), [], []).count() == 0


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(15)
    rows = [(None, True), ("s://free.org/", None)]
    total_counts = Counter()
    bad_counts = Counter()
    for _ in range(900):
        host, *path = rng.choice(["free", "news", "pills", "shop"]), *rng.sample(
            ["bets", "a", "b", "c", "d"], 2
        )
        is_bad = rng.random() < (
            0.97 if host == "pills" or (host == "free" and "bets" in path) else 0.05
        )
        rows.append((f"s://{host}.org/{'/7/'.join(path)}", is_bad))
        tokens = sorted(
            [f"host:{host}", "host:org", *(f"path:{segment}" for segment in path)]
        )
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        bad_counts.update(itemsets * is_bad)
    n_bad_urls = sum(is_bad is True for _, is_bad in rows)
    confident = [
        itemset
        for itemset, count in bad_counts.items()
        if count >= 10 and count >= 0.8 * total_counts[itemset]
    ]
    minimal = [
        itemset
        for itemset in confident
        if not any(set(other) < set(itemset) for other in confident)
    ]
    assert sorted(minimal) == [("host:free", "path:bets"), ("host:pills",)]
    assert set(mine_token_rules(spark.createDataFrame(rows, EXAMPLES_SCHEMA))) == {
        TokenRule(
            itemset,
            bad_counts[itemset] / n_bad_urls,
            bad_counts[itemset] / total_counts[itemset],
        )
        for itemset in minimal
    }


@pytest.mark.parametrize("session", ["spark", "large"])
def test_mined_rules_match_brute_force_for_long_urls(request, session):
    rng = random.Random(17)
    template = list("abcdefghijklmn")
    paths = (
        [([*template, "x", "y"], True)] * 6
        + [(["x", "y"], True)] * 6
        + [(["x"], False), (["y"], False)] * 90
    )
    paths += [(["v", "w"], True), (["v"], False), (["w"], False)] * 10
    for _ in range(400):
        extra = rng.sample("opqrs", rng.randint(2, 3))
        paths.append(
            (
                rng.sample(template, rng.choice([2, 13, 14])) + extra,
                set(extra) == set("opq"),
            )
        )
    total_counts, bad_counts = Counter(), Counter()
    for path, is_bad in paths:
        tokens = sorted(["host:shop", *(f"path:{segment}" for segment in path)])
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        bad_counts.update(itemsets * is_bad)
    n_bad_urls = sum(is_bad for _, is_bad in paths)
    confident = [
        itemset
        for itemset, count in bad_counts.items()
        if count >= 10 and count / total_counts[itemset] >= 0.8
    ]
    minimal = [
        itemset
        for itemset in confident
        if not any(set(other) < set(itemset) for other in confident)
    ]
    assert {
        ("path:x", "path:y"),
        ("path:v", "path:w"),
        ("path:o", "path:p", "path:q"),
    } <= set(minimal)
    rows = [(f"s://shop/{'/'.join(path)}", is_bad) for path, is_bad in paths]
    assert set(
        mine_token_rules(
            request.getfixturevalue(session).createDataFrame(rows, EXAMPLES_SCHEMA)
        )
    ) == {
        TokenRule(
            itemset,
            bad_counts[itemset] / n_bad_urls,
            bad_counts[itemset] / total_counts[itemset],
        )
        for itemset in minimal
    }


def test_mining_handles_duplicate_long_urls_and_empty_input(spark):
    url = "s://spam/" + "/".join("x" * length for length in range(1, 200))
    examples_df = spark.createDataFrame([(url, True)] * 50, EXAMPLES_SCHEMA)
    assert len(mine_token_rules(examples_df, MiningConfig(basket_tokens=6))) == 200
    assert mine_token_rules(examples_df.limit(0)) == []
