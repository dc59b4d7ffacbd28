"""Mix data sources to target weights by allocating a token budget over a hierarchy, e.g. domain, language, source."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.llm.spreading import attach, settle, with_exclusive_prefix_sum
from trailmill.plans.frames import aggregate


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy. A node's weight, relative to its siblings, is looked up by its value in `column`."""

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    otherwise: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf
            for weight in [*self.weights.values(), self.otherwise]
        ):
            raise ValueError("Weights must be finite and not negative")

    def weight_of(self, value: Column) -> Column:
        names = F.lit(list(self.weights))
        weights = F.lit([float(weight) for weight in self.weights.values()])
        weight_map = F.map_from_arrays(
            names.cast("array<string>"), weights.cast("array<double>")
        )
        return F.coalesce(
            F.try_element_at(weight_map, value), F.lit(float(self.otherwise))
        )


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings: sample `total_tokens` (default: corpus size), using each document at most `max_epochs` times."""

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0


def compute_leaf_budgets(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute `path, n_rows, available, budget` for each leaf from `n_tokens` and the level columns.

    Each node splits its budget among its children by weight. A child's shortfall is redistributed to its siblings
    by weight, and moves up to the parent's siblings only once all children are exhausted. Budgets are integer token
    counts that sum to the requested total, capped at the total supply. Nodes with weight 0 get no budget.
    """
    leaves = settle(
        aggregate(
            _select_token_counts(docs, config),
            ["path"],
            "count(*) AS n_rows",
            "sum(n_tokens) AS available",
        )
    )
    total_tokens = config.total_tokens
    if total_tokens is None:
        total_tokens = leaves.selectExpr("coalesce(sum(available), 0)").first()[0]
    weights = [
        level.weight_of(F.col("path")[depth])
        for depth, level in enumerate(config.levels)
    ]
    eligible_leaves = leaves.where(F.array_min(F.array(*weights)) > 0)
    budgets = None
    for depth, weight in enumerate(weights):
        leaves_by_prefix = eligible_leaves.selectExpr(
            f"slice(path, 1, {depth + 1}) AS path", "available"
        )
        nodes = aggregate(
            leaves_by_prefix,
            ["path"],
            f"sum(available) * {config.max_epochs} AS supply",
        )
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        if budgets is None:
            budgets = _allocate_child_budgets(
                nodes.withColumn("granted", F.lit(total_tokens))
            )
        else:
            budgets = _allocate_child_budgets(
                nodes.join(budgets.toDF("parent", "granted"), "parent")
            )
    return leaves.join(budgets, "path", "left").fillna(0, ["budget"])


def build_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the sampled rows of `docs`, once per 0-based `epoch` they appear in. Other columns are unchanged.

    `docs` needs `doc_id`, `n_tokens` and the level columns, and should be materialized as it is scanned repeatedly.
    Each leaf is treated as a stream of epochs, each a seeded shuffle of its documents, and contributes the shortest
    prefix that meets its budget. Documents are never truncated, so a leaf overshoots by less than one document.

    A null level value forms its own node with the default weight. Rows with a null or non-positive token count
    are never sampled. Rows in a leaf that share an id, including null, are all counted and sampled
    together. Empty input returns no rows, and an existing `epoch` column is replaced.
    """
    return sample_mixture(
        docs.where("n_tokens > 0"), plan_mixture(docs, config), config
    )


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each leaf's `full_epochs` and the `last_draw` cutoff for its partial epoch, without reading any text."""
    budgets = compute_leaf_budgets(docs, config).where("budget > 0")
    epoch_exprs = ["budget DIV available AS full_epochs", "budget % available AS rest"]
    budgets = settle(budgets.selectExpr("path", "n_rows", *epoch_exprs))
    candidates = attach(
        _select_token_counts(docs, config), budgets, "path", "doc_id"
    ).selectExpr("*", f"{_sampling_key_sql(config)} AS draw")
    sampled = with_exclusive_prefix_sum(
        candidates, ["path"], "draw", "n_tokens", "before"
    ).where("before < rest")
    return settle(
        budgets.join(
            aggregate(sampled, ["path"], "max(draw) AS last_draw"), "path", "left"
        )
    )


def sample_mixture(
    docs: DataFrame, plan: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Apply a mixture plan to documents that have tokens. Uses only their ids and leaf paths, and needs no sort."""
    keyed_docs = docs.drop("epoch").select(
        _path(config), "doc_id", F.struct("*").alias("original")
    )
    n_epochs_sql = f"int(full_epochs) + if({_sampling_key_sql(config)} <= last_draw, 1, 0) AS n_epochs"
    sampled = (
        attach(keyed_docs, plan, "path", "doc_id")
        .selectExpr("original", n_epochs_sql)
        .where("n_epochs > 0")
    )
    return sampled.selectExpr(
        "original.*", "explode(sequence(0, n_epochs - 1)) AS epoch"
    )


def _path(config: MixtureConfig) -> Column:
    return F.array(
        *(F.col(level.column).cast("string") for level in config.levels)
    ).alias("path")


def _sampling_key_sql(config: MixtureConfig) -> str:
    """Return SQL for a document's sort key in the final partial epoch, the only epoch where order matters."""
    return f"xxhash64({config.seed}L, full_epochs, doc_id)"


def _select_token_counts(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    return docs.where("n_tokens > 0").select(_path(config), "doc_id", "n_tokens")


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: children get equal tokens per unit weight, capped at their supply."""
    parent_window = "PARTITION BY parent"
    supply_asc_window = (
        f"{parent_window} ORDER BY supply / weight, path ROWS UNBOUNDED PRECEDING"
    )
    supply_desc_window = f"{parent_window} ORDER BY supply / weight DESC, path DESC ROWS UNBOUNDED PRECEDING"
    # Tokens per unit weight if exactly the children with less supply per weight are exhausted. The true rate is the max.
    rate_sql = f"(granted - sum(supply) OVER ({supply_asc_window}) + supply) / sum(weight) OVER ({supply_desc_window})"
    remainder_rank_sql = f"row_number() OVER ({parent_window} ORDER BY whole = supply, whole - share, path)"
    round_up_sql = f"whole < supply AND {remainder_rank_sql} <= granted - sum(whole) OVER ({parent_window})"
    return (
        children.selectExpr("*", f"{rate_sql} AS level")
        .selectExpr(
            "*", f"least(supply, weight * max(level) OVER ({parent_window})) AS share"
        )
        .selectExpr("*", "floor(share) AS whole")
        .selectExpr("path", f"whole + if({round_up_sql}, 1, 0) AS budget")
    )
