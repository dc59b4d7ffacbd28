"""Allow or block URLs using explicit rules, falling back to site reputation.

A site is a host name. Reputation uses a hierarchical prior: sites pool evidence within their registered domain,
and domains within their public suffix. A single bad page therefore does not block a site, while a new subdomain
of a known spam farm is blocked before any of its pages has been labelled.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.llm.reputation import posterior_lower_bound, with_posterior
from trailmill.llm.rule_lists import find_best_matching_rules
from trailmill.llm.spreading import attach, settle
from trailmill.plans.frames import aggregate

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes, in Public Suffix List notation.
PUBLIC_SUFFIXES = """
    ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr com.tw
    edu.au github.io gov.au gov.uk ne.jp net.au or.jp org.au org.uk
""".split()

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USER_PORT_OR_FINAL_DOT = r"(?s)\A.*@|\.?(:[0-9]*)?\z"
_IP_ADDRESS = r"\A(\[.*\]|[0-9.]+)\z"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the prefix `path` on a lowercase `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def compute_site_reputations(
    url_labels: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Aggregate `url, is_bad` to one row per site. A null `is_bad` means unlabelled; duplicate rows all count.

    Returns `site, domain, suffix`, the counts `n_rows, n_labelled, n_bad`, the posterior mean `bad_rate`, and its
    lower bound `min_bad_rate` at the given `confidence`. A site is a host without user info, port or trailing
    dot. IP addresses and URLs without a host are treated as their own domains with an empty suffix.
    `suffixes` may be the full Public Suffix List, including wildcards and exceptions.
    """
    pages = url_labels.select(
        _extract_site(_extract_host("url")).alias("site"), "is_bad"
    )
    sites = aggregate(
        pages,
        ["site"],
        "count(*) AS n_rows",
        "count(is_bad) AS n",
        "count_if(is_bad) AS n_bad",
    )
    sites = sites.withColumns(
        {
            "n_labels": _count_suffix_labels(suffixes),
            "is_address": F.col("site").rlike(_IP_ADDRESS),
        }
    )
    sites = sites.selectExpr(
        "* EXCEPT (n_labels, is_address)",
        "IF(is_address, site, substring_index(site, '.', -n_labels - 1)) AS domain",
        "IF(is_address, '', substring_index(site, '.', -n_labels)) AS suffix",
        "0 AS web",
    )
    posteriors = with_posterior(settle(sites), ["site", "domain", "suffix", "web"])
    return posteriors.withColumn(
        "min_bad_rate", posterior_lower_bound(confidence)
    ).selectExpr(
        "site",
        "domain",
        "suffix",
        "n_rows",
        "n n_labelled",
        "n_bad",
        "alpha / (alpha + beta) bad_rate",
        "min_bad_rate",
    )


def classify_urls(
    pages: DataFrame,
    url_labels: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Add or replace `host, path, rule, verdict, bad_rate, min_bad_rate` for each `url`, regardless of its length.

    The host runs from the first `://` to a `/`, `?` or `#` and is ASCII-lowercased; the path runs from there to a
    `?` or `#`. Both are empty if the URL is null or has no `://`. Rules match the host as is, including the port.
    The longest match wins; ties go to block rules, then to the longer host. If no rule matches, a page is blocked
    when its site's `min_bad_rate`, from `compute_site_reputations` on `url_labels`, exceeds `max_bad_rate`. With no
    labels, the default thresholds block nothing. All rows, including duplicates, and other columns are preserved.

    For more than a few dozen `rules`, pass a DataFrame of `verdict, host, path`, which may be any size. Its hosts
    are ASCII-lowercased, null paths are treated as empty, rows with a null host are ignored, and an unknown verdict
    raises ValueError.
    """
    unlabelled = pages.selectExpr("url", "boolean(NULL) AS is_bad")
    sites = compute_site_reputations(
        url_labels.select("url", "is_bad").unionByName(unlabelled), confidence, suffixes
    )
    output_cols = ("host", "path", "rule", "verdict", "bad_rate", "min_bad_rate")
    parsed = pages.drop(*output_cols).select(
        F.struct("*").alias("page"),
        _extract_host("url").alias("host"),
        _extract_url_part("url", 2).alias("path"),
    )
    salt_cols = ", ".join(
        f"page.`{name}`"
        for name, dtype in pages.drop(*output_cols).dtypes
        if "map<" not in dtype
    )
    parsed = _with_best_matching_rule(parsed, rules, salt_cols).withColumn(
        "site", _extract_site(F.col("host"))
    )
    scored = attach(
        parsed,
        settle(sites.select("site", "n_rows", "bad_rate", "min_bad_rate")),
        "site",
        salt_cols,
    )
    verdict_expr = f"coalesce(decisive.verdict, IF(min_bad_rate > {max_bad_rate}D, '{BLOCK}', '{ALLOW}')) AS verdict"
    return scored.selectExpr(
        "page.*",
        "host",
        "path",
        "decisive.name AS rule",
        verdict_expr,
        "bad_rate",
        "min_bad_rate",
    )


def _extract_url_part(url_col: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH, group)


def _extract_host(url_col: str) -> Column:
    return _lowercase_ascii(_extract_url_part(url_col, 1))


def _lowercase_ascii(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _extract_site(host: Column) -> Column:
    return F.regexp_replace(host, _USER_PORT_OR_FINAL_DOT, "")


def _with_best_matching_rule(
    pages: DataFrame, rules: Sequence[UrlRule] | DataFrame, salt_cols: str
) -> DataFrame:
    """Add `decisive`, the `struct(name, verdict)` of the best rule for `host` and `path`, or null if none matches."""
    if not isinstance(rules, DataFrame):
        return pages.withColumn("decisive", _first_matching_rule(rules))
    rules = rules.where("host IS NOT NULL")
    if invalid_rule := rules.where(
        f"verdict IS NULL OR verdict NOT IN ('{ALLOW}', '{BLOCK}')"
    ).first():
        raise ValueError(
            f"The rule on {invalid_rule.host} has the unknown verdict {invalid_rule.verdict!r}"
        )
    normalized_rules = rules.select(
        _lowercase_ascii(F.col("host")),
        F.coalesce("path", F.lit("")),
        F.col("verdict") == BLOCK,
    )
    matches = find_best_matching_rules(
        pages, normalized_rules.toDF("rule_host", "rule_path", "blocks")
    )
    address_expr = "concat(host, path) AS address"
    verdict_expr = f"IF(blocks, '{BLOCK}', '{ALLOW}') AS verdict"
    matches = matches.selectExpr(
        address_expr, "n_rows", f"struct(name, {verdict_expr}) AS decisive"
    )
    return attach(
        pages.selectExpr("*", address_expr), matches, "address", salt_cols, "left"
    ).drop("address")


def _first_matching_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, -len(rule.host)),
    )
    match_exprs = (
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted_rules
    )
    return F.coalesce(*match_exprs, F.lit(None)).cast(
        "STRUCT<name: STRING, verdict: STRING>"
    )


def _count_suffix_labels(suffixes: Sequence[str]) -> Column:
    """Count the trailing labels of `site` that form its public suffix. The count is always at least 1."""
    wildcards = [
        suffix.removeprefix("*.") for suffix in suffixes if suffix.startswith("*.")
    ]
    exceptions = [
        suffix.removeprefix("!") for suffix in suffixes if suffix.startswith("!")
    ]
    length_exprs = []
    for n in range(
        max((suffix.count(".") + 1 for suffix in suffixes), default=1), 1, -1
    ):
        candidate, parent = (
            F.substring_index("site", ".", -n_labels) for n_labels in (n, n - 1)
        )
        length_exprs.append(
            F.when(candidate.isin(exceptions), n - 1).when(
                candidate.isin(list(suffixes)) | parent.isin(wildcards), n
            )
        )
    return F.coalesce(*length_exprs, F.lit(1))
