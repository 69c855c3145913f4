"""Frequent item sets and rules against counts of every subset, on baskets made up here."""

from __future__ import annotations

import collections
from itertools import combinations

import numpy as np

from marketlens.operators.item_sets import association_rules, frequent_item_sets


def test_item_sets_and_rules_match_brute_force(spark):
    random = np.random.default_rng(3)
    names = ["", "é", "milk", "bread", "Tea", "jam", "\U0001f34e", "Ａ"]
    baskets = [[names[i] for i in random.permutation(8)[: random.integers(0, 7)]] for _ in range(300)] + [["rare"], ["rare", "milk"]]
    found = frequent_item_sets(spark.createDataFrame([(b,) for b in baskets], "items array<string>").repartition(5), 12)
    counts = collections.Counter(s for b in baskets for k in range(1, 7) for s in combinations(sorted(b), k))
    want = {s: n for s, n in counts.items() if n >= 12}
    assert max(map(len, want)) > 3 and {tuple(r["items"]): r["freq"] for r in found.collect()} == want

    rules = {(tuple(r.antecedent), r.consequent): r for r in association_rules(found, len(baskets), 0.4).collect()}
    parts = {(s[:i] + s[i + 1 :], s[i]): n for s, n in want.items() if len(s) > 1 for i in range(len(s))}
    assert rules.keys() == {(a, c) for (a, c), n in parts.items() if n / want[a] >= 0.4}
    for (a, c), r in rules.items():
        n = parts[a, c]
        assert (r.n_baskets, r.support, r.confidence) == (n, n / len(baskets), n / want[a])
        assert np.isclose(r.lift, n / want[a] / (want[c,] / len(baskets)))


def test_no_baskets_have_no_item_sets(spark):
    none = frequent_item_sets(spark.createDataFrame([], "items array<string>"), 0)
    assert none.count() == 0 and association_rules(none, 0, 0.25).count() == 0
