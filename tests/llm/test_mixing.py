import random
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm.corpus import frame, sorted_rows, with_extra_columns
from trailmill.llm import jobs
from trailmill.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    compute_leaf_budgets,
    build_mixture,
)

SCHEMA = "doc_id BIGINT, domain STRING, lang STRING, source STRING, n_tokens BIGINT"
LEVELS = [
    MixtureLevel("domain", {"web": 1, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 3}),
    MixtureLevel("source"),
]
AVAILABLE_TOKENS = {
    ("web", "en", "a"): 10,
    ("web", "en", "b"): 5000,
    ("web", "de", "c"): 5000,
    ("books", "en", "d"): 100,
    ("books", "de", "e"): 500,
    ("spam", "en", "f"): 900,
}


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        # Source a's shortfall is reallocated only to b, and that of English books only to German books.
        (800, [10, 290, 100, 100, 300, 0]),
        # Web exceeds its 50% share only after all books are exhausted.
        (2001, [10, 1041, 350, 100, 500, 0]),
        (10**6, [10, 5000, 5000, 100, 500, 0]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, total, expected):
    docs = frame(
        spark,
        [
            (n, *path, tokens)
            for n, (path, tokens) in enumerate(AVAILABLE_TOKENS.items())
        ],
        SCHEMA,
    )
    budgets = {
        tuple(row.path): row.budget
        for row in compute_leaf_budgets(docs, MixtureConfig(LEVELS, total)).collect()
    }
    assert budgets == dict(zip(AVAILABLE_TOKENS, expected))


def reference_budgets(
    available: dict[tuple, int], total_budget: int, depth: int = 0
) -> dict[tuple, int]:
    """Allocate one token at a time to the child that is furthest below its weighted share and still has capacity."""
    if depth == len(LEVELS):
        return dict.fromkeys(available, total_budget)
    subtrees = {
        path[depth]: {
            leaf: n for leaf, n in available.items() if leaf[depth] == path[depth]
        }
        for path in available
    }
    weights = {name: LEVELS[depth].weights.get(name, 1) for name in subtrees}
    allocated = Counter()
    limits = {
        name: sum(subtree.values()) * (weights[name] > 0)
        for name, subtree in subtrees.items()
    }
    for _ in range(min(total_budget, sum(limits.values()))):
        eligible = (name for name in subtrees if allocated[name] < limits[name])
        allocated[
            min(eligible, key=lambda name: (allocated[name] + 0.5) / weights[name])
        ] += 1
    subtree_budgets = (
        reference_budgets(subtree, allocated[name], depth + 1)
        for name, subtree in subtrees.items()
    )
    return {
        path: budget
        for leaf_budgets in subtree_budgets
        for path, budget in leaf_budgets.items()
    }


@pytest.mark.parametrize("share", [0.2, 0.8])
def test_budgets_match_reference_allocation(spark, share):
    rng = random.Random(share)
    choices = (["web", "books", "spam", "news"], ["en", "de", "fr"], "abcde")
    available = {
        tuple(map(rng.choice, choices)): rng.randint(1, 10 ** rng.randint(1, 4))
        for _ in range(45)
    }
    docs = frame(spark, [(0, *path, n) for path, n in available.items()], SCHEMA)
    total = int(share * sum(available.values()))
    budgets = {
        tuple(row.path): row.budget
        for row in compute_leaf_budgets(docs, MixtureConfig(LEVELS, total)).collect()
    }
    expected = reference_budgets(available, total)
    # The two rounding methods may differ by one token per level.
    assert sum(budgets.values()) == sum(expected.values()) and budgets == pytest.approx(
        expected, abs=len(LEVELS)
    )


def test_each_leaf_is_sampled_in_seeded_epoch_order(spark, tiny_limits):
    docs = frame(
        spark,
        [
            (n, "web", "en", "large" if n >= 20 else "small", 1 + n % 9)
            for n in range(400)
        ],
        SCHEMA,
    )
    config = MixtureConfig(
        [MixtureLevel("source")], total_tokens=500, max_epochs=4, seed=7
    )
    candidates = docs.selectExpr("*", "explode(sequence(0L, 3L)) AS epoch")
    candidates = candidates.selectExpr("*", "xxhash64(7L, epoch, doc_id) AS n")
    expected, sampled_tokens = [], Counter()
    for row in candidates.orderBy("epoch", "n").collect():
        if sampled_tokens[row.source] < 250:
            sampled_tokens[row.source] += row.n_tokens
            expected.append((row.doc_id, row.epoch))
    assert max(epoch for _, epoch in expected) == 2
    assert sorted_rows(
        build_mixture(docs, config).select("doc_id", "epoch")
    ) == sorted_rows(expected)
    assert sorted_rows(
        build_mixture(docs, replace(config, seed=8)).select("doc_id", "epoch")
    ) != sorted_rows(expected)


def test_edge_case_rows(spark):
    rows = [
        (1, None, None, None, 5),
        (2, "web", "en", "a", None),
        (3, "web", "en", "a", 0),
    ]
    rows += [(None, "web", "en", "a", 2)]
    rows += [
        (4, "web", None, "a", 10**12),
        *[(5, "books", "en", "it's", 3)] * 2,
        (6, "spam", "en", "a", 1),
    ]
    docs = with_extra_columns(
        frame(spark, rows, SCHEMA), "path", "draw", "original", "tokens", "epoch"
    )
    mixture = build_mixture(docs, MixtureConfig(LEVELS))
    assert mixture.columns == docs.columns
    assert sorted_rows(mixture.select("doc_id", "epoch", "path")) == [
        (n, 0, "extra") for n in (1, 4, 5, 5, None)
    ]


def test_empty_table(spark):
    assert (
        build_mixture(frame(spark, [], SCHEMA), MixtureConfig(LEVELS)).collect() == []
    )


def test_sample_mixture_matches_target_weights(spark, large_sample):
    tokens = dict(
        jobs.source_mixture(spark, large_sample)
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    shares = {domain: n / sum(tokens.values()) for domain, n in tokens.items()}
    assert shares == pytest.approx(jobs.RECIPE.levels[0].weights, abs=0.01)
