"""Match URLs against rule lists that are too large to inline in a query plan.

To avoid a cross join, each URL is exploded into its host suffixes and joined to the path lengths of the rules
for those suffixes. Its path prefixes of exactly those lengths are then looked up. Both steps are equi-joins,
and a hot key, such as a rule on `com`, is distributed across tasks.
"""

from pyspark.sql import DataFrame

from trailmill.llm.spreading import scratch_space, settle
from trailmill.plans.frames import aggregate
from trailmill.plans.skew import lookup_join

_RULE_KEY = ["rule_host", "rule_path"]


def find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `n_rows, name, blocks` for each distinct `host, path` matching a `rule_host, rule_path, blocks` rule.

    The longest match wins. Ties prefer blocking rules, then the longer host. All values must be non-null.
    """
    with scratch_space() as materialize:
        rules = materialize(aggregate(rules, _RULE_KEY, "bool_or(blocks) AS blocks"))
        path_lengths = materialize(
            rules.selectExpr("rule_host", "length(rule_path) AS n_chars").distinct()
        )
        max_labels = path_lengths.selectExpr(
            f"coalesce(max({_label_count_sql('rule_host')}), 1)"
        ).first()[0]
        n_suffixes = f"least({_label_count_sql('host')}, {max_labels})"
        host_suffixes = (
            f"transform(sequence(1, {n_suffixes}), n -> substring_index(host, '.', -n))"
        )
        distinct_urls = materialize(
            aggregate(urls, ["host", "path"], "count(*) AS n_rows")
        )
        exploded = distinct_urls.selectExpr(
            "*", f"explode({host_suffixes}) AS rule_host"
        )
        probes = lookup_join(
            exploded, path_lengths, ["rule_host"], condition="n_chars <= length(path)"
        )
        matches = lookup_join(
            materialize(probes.selectExpr("*", "left(path, n_chars) AS rule_path")),
            rules,
            _RULE_KEY,
        )
        rank = "struct(length(rule_host) + n_chars, blocks, length(rule_host), concat(rule_host, rule_path) AS name)"
        best_matches = aggregate(matches, distinct_urls.columns, f"max({rank}) AS best")
        return settle(
            best_matches.select(*distinct_urls.columns, "best.name", "best.blocks")
        )


def _label_count_sql(host: str) -> str:
    return f"length({host}) - length(replace({host}, '.')) + 1"
