"""Merkle trees over the paragraphs and sections of a text, using only built-in SQL functions.

Each line is a paragraph. Sections use content-defined chunking: a section ends after a blank line, or after a
paragraph whose hash is in the lowest eighth of the hash range. This splits texts that have no blank lines and
keeps edits from shifting distant boundaries. Each level has its own hash prefix for domain separation.
Barring a SHA-256 collision, roots are equal if and only if the texts are equal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merkle_tree(text_sql: str) -> Column:
    """Build `struct(root, sections)` from a SQL string expression. Null is treated as empty text (one paragraph).

    A section is `struct(hash, first_line, paragraphs)` with 0-based line numbers, and a paragraph is
    `struct(hash, n_chars)`. Runtime is linear in the length of the text.
    """
    leaves_sql = f"""transform(split(coalesce({text_sql}, ''), '\\n'),
                           line -> struct(sha2(concat('p', line), 256) AS hash, length(line) AS n_chars))"""
    boundaries_sql = """filter(sequence(0, size(leaves)),
                     n -> n IN (0, size(leaves)) OR get(leaves, n - 1).n_chars = 0 OR get(leaves, n - 1).hash < '2')"""
    section_sql = f"struct({_node_hash_sql('s', 'members')} AS hash, cuts[n] AS first_line, members AS paragraphs)"
    paragraphs_sql = "slice(leaves, cuts[n] + 1, cuts[n + 1] - cuts[n])"
    sections_sql = f"transform(sequence(0, size(cuts) - 2), n -> {_let(section_sql, members=paragraphs_sql)})"
    tree_sql = (
        f"struct({_node_hash_sql('r', 'branches')} AS root, branches AS sections)"
    )
    return F.expr(
        _let(tree_sql, leaves=leaves_sql, cuts=boundaries_sql, branches=sections_sql)
    )


def with_tree(docs: DataFrame) -> DataFrame:
    """Add or replace `tree` with the `merkle_tree` of `text`, preserving all rows and other columns."""
    return docs.withColumn("tree", merkle_tree("text"))


def tree_similarity(left_col: str, right_col: str) -> Column:
    """Score two tree columns: 1 for equal roots, otherwise just under the fraction of text in shared paragraphs.

    Each distinct paragraph is counted once and weighted by its length, regardless of position.
    """
    overlap_sql = f"2 * {_total_length_sql('array_intersect(ours, theirs)')} / ({_total_length_sql('ours')} + {_total_length_sql('theirs')} + 1)"
    similarity_sql = _let(
        overlap_sql,
        ours=_distinct_leaves_sql(left_col),
        theirs=_distinct_leaves_sql(right_col),
    )
    return F.expr(f"if({left_col}.root = {right_col}.root, 1D, {similarity_sql})")


def diff_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return `doc_id, change, section, line, n_chars` for each paragraph 'removed' from or 'added' to a document.

    Both inputs need `doc_id, tree`. Only documents with different roots are compared, and within them only
    unmatched sections. Positions are 0-based and refer to the version containing the paragraph. If duplicate
    counts differ, the last occurrences are reported. Moved paragraphs are not changes. A document present in
    only one input is reported as entirely added or removed. Rows with a null id are dropped, and duplicate ids
    are deduplicated by keeping the tree with the lowest root hash.
    """
    old_trees, new_trees = (
        df.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min_by("tree", "tree.root").alias(name))
        for df, name in ((before, "old"), (after, "new"))
    )
    changed_docs = old_trees.join(new_trees, "doc_id", "full").where(
        "NOT (old.root <=> new.root)"
    )
    versions = changed_docs.selectExpr(
        "doc_id",
        "stack(2, 'removed', old.sections, 'added', new.sections) AS (change, parts)",
    )
    sections = _find_unmatched_nodes(
        versions.selectExpr("doc_id", "change", "posexplode(parts) AS (section, node)"),
        "section",
    )
    paragraphs = sections.selectExpr("*", "posexplode(node.paragraphs) AS (n, leaf)")
    paragraphs = paragraphs.selectExpr(
        "doc_id", "change", "section", "node.first_line + n AS line", "leaf AS node"
    )
    return _find_unmatched_nodes(paragraphs, "line").selectExpr(
        "doc_id", "change", "section", "line", "node.n_chars"
    )


def _find_unmatched_nodes(nodes: DataFrame, order_col: str) -> DataFrame:
    """Match nodes across the two versions by hash and occurrence number, and return the unmatched ones."""
    numbered = nodes.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY doc_id, node.hash, change ORDER BY {order_col}) nth",
    )
    flagged = numbered.selectExpr(
        "*", "count(*) OVER (PARTITION BY doc_id, node.hash, nth) = 2 AS paired"
    )
    return flagged.where("NOT paired").select(*nodes.columns)


def _let(body: str, **bindings: str) -> str:
    """Build a SQL let-expression that evaluates each binding once, however often later bindings or `body` use it."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _node_hash_sql(tag: str, children_sql: str) -> str:
    return f"sha2(concat('{tag}', array_join({children_sql}.hash, '')), 256)"


def _distinct_leaves_sql(tree_col: str) -> str:
    """Encode distinct paragraphs as hash + length strings. Spark intersects strings in linear time, but not structs."""
    return f"array_distinct(transform(flatten({tree_col}.sections.paragraphs), leaf -> concat(leaf.hash, leaf.n_chars)))"


def _total_length_sql(leaves_sql: str) -> str:
    return f"aggregate({leaves_sql}, 0L, (total, leaf) -> total + bigint(substring(leaf, 65)))"
