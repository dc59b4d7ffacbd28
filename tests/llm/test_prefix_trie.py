import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import frame, sorted_rows, table, with_extra_columns
from trailmill.llm import jobs, prefix_trie
from trailmill.llm.perfect_hash import ABSENT, PerfectHash
from trailmill.llm.prefix_trie import build_trie

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
TRIE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    conv_ids_by_node = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    n_children = defaultdict(int)
    n_leaves = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node in filter(None, conv_ids_by_node):
        n_children[node[:-1]] += 1
    for node, ids in conv_ids_by_node.items():
        for depth in range(len(node) + 1):
            n_leaves[node[:depth]] += not n_children[node]
            saved_tokens[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    rows = []
    for node, ids in conv_ids_by_node.items():
        ends_sha256 = sha256(
            ",".join(str(n) for n in ids if len(conversations[n]) == len(node)).encode()
        ).hexdigest()
        parent_conv_id = conv_ids_by_node[node[:-1]][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent_conv_id,
                len(ids),
                n_children[node],
                n_leaves[node],
                saved_tokens[node],
                ends_sha256,
            )
        )
    return sorted_rows(rows)


def make_turns_df(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, 2 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return frame(spark, rows, SCHEMA)


def generate_conversations(rng: random.Random) -> dict[int, list[tuple[str, str]]]:
    """Generate synthetic conversations that share prefixes of random length. A third are identical."""
    messages = [
        ("user", "hi"),
        ("user", "hé"),
        ("bot", "hi"),
        ("userh", "i"),
        ("", ""),
        ("bot", "long " * 20_000),
    ]
    conversations = [[], [messages[0]] * 60]
    for _ in range(80):
        base = rng.choice(conversations)
        conversations.append(
            base[: rng.randint(0, len(base))]
            + rng.choices(messages, [9] * 5 + [1], k=rng.randrange(5))
        )
    conversations += [conversations[5]] * 40
    return dict(zip(rng.sample(range(-500, 5000), len(conversations)), conversations))


@pytest.mark.parametrize(
    "limits", [{}, {"shard_turns": 150, "band_turns": 3}, {"band_turns": 1}]
)
def test_matches_reference_trie_regardless_of_sharding(
    spark, request, monkeypatch, limits
):
    if "shard_turns" in limits:
        request.getfixturevalue("tiny_limits")
        monkeypatch.setattr(prefix_trie, "_IDS_PER_PIECE", 7)
    conversations = generate_conversations(random.Random(len(limits)))
    ids_df = frame(
        spark,
        [(conv_id,) for conv_id in [*conversations, *conversations, None]],
        "conv_id BIGINT",
    )
    trie = build_trie(
        with_extra_columns(
            make_turns_df(spark, conversations), "node", "depth", "step", "n_tokens"
        ),
        ids_df,
        **limits,
    )
    assert sorted_rows(trie.with_end_digests().select(TRIE_COLUMNS)) == reference_trie(
        conversations
    )


def test_nulls_ties_and_duplicate_rows(spark):
    # Synthetic turns.
    rows = [
        (1, 5, "b", "x"),
        (1, None, None, None),
        (1, 5, "a", "y"),
        (1, 5, "a", "y"),
        (None, 0, "a", "lost"),
    ]
    rows += [(2, 0, "", ""), (2, 1, "a", "y")]
    trie = build_trie(frame(spark, rows, SCHEMA))
    conversations = {
        1: [("", ""), ("a", "y"), ("a", "y"), ("b", "x")],
        2: [("", ""), ("a", "y")],
    }
    assert sorted_rows(trie.with_end_digests().select(TRIE_COLUMNS)) == reference_trie(
        conversations
    )
    shared_path_df = trie.paths.where("conv_id = 2").join(
        trie.nodes.select("node", "n_convs"), "node"
    )
    assert sorted_rows(shared_path_df.select("depth", "turn", "n_convs")) == [
        (0, None, 2),
        (1, 0, 2),
        (2, 1, 2),
    ]


def test_custom_token_count_column_and_empty_table(spark):
    turns_df = frame(
        spark, [(n, 0, "user", "made up", 7) for n in range(3)], f"{SCHEMA}, size INT"
    )
    assert sorted_rows(
        build_trie(turns_df, n_tokens="size").nodes.select("depth", "saved_tokens")
    ) == [(0, 14), (1, 14)]
    assert build_trie(turns_df.limit(0)).with_end_digests().isEmpty()


def test_digest_collision_raises_instead_of_merging_nodes(spark, monkeypatch):
    original_digest = prefix_trie._digest
    monkeypatch.setattr(
        prefix_trie,
        "_digest",
        lambda depth, *sums: f"IF({depth} = 2, {original_digest('2')}, {original_digest(*sums)})",
    )
    turns_df = make_turns_df(
        spark, {1: [("a", "1"), ("b", "2")], 2: [("a", "3"), ("b", "4")]}
    )
    with pytest.raises(Exception, match="Two different prefixes have one digest"):
        build_trie(turns_df).nodes.collect()


def test_sample_prefixes_match_reference_trie(spark, sample):
    conversations = defaultdict(list)
    for row in sorted(table(sample, "conversations"), key=lambda row: row["turn"]):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    actual_df = jobs.shared_openings(spark, sample).select(TRIE_COLUMNS[:-1])
    assert sorted_rows(actual_df) == sorted_rows(
        [row[:-1] for row in reference_trie(conversations)]
    )


@pytest.mark.parametrize("n", [0, 1, 2, 63, 20_000])
def test_hash_is_minimal_perfect_and_detects_unknown_keys(n):
    # Use digests that differ in only a few bits of one 64-bit half.
    digests = [
        (number << 64 * (number % 2)).to_bytes(16, "little") for number in range(2 * n)
    ]
    known_keys, unknown_keys = (
        pa.chunked_array([chunk, chunk], pa.binary())
        for chunk in (digests[:n], digests[n:])
    )
    perfect_hash = PerfectHash(known_keys)
    slots = perfect_hash.slots(known_keys)
    assert (
        len(perfect_hash) == n
        and sorted(slots[:n]) == list(range(n))
        and np.array_equal(slots[:n], slots[n:])
    )
    assert (perfect_hash.slots(unknown_keys) == ABSENT).all()


def test_conversations_can_be_reconstructed_from_nodes_with_texts(spark, no_broadcasts):
    # Synthetic, skewed turns: most share the same text, and one is very long.
    rng = random.Random(7)
    texts = ["ok"] * 6 + [None, "", "é"]
    roles = ["user", "assistant", None]
    rows = [
        (n, turn, rng.choice(roles), rng.choice(texts))
        for n in range(80)
        for turn in range(rng.randint(1, 5))
    ]
    rows += [
        (80, None, "b", "x" * 3_000_000),
        (80, None, "a", "tie"),
        (80, 1, "a", "twice"),
        (80, 1, "a", "twice"),
    ]
    turns_df = with_extra_columns(
        frame(spark, [*rows, (None, 0, "user", "stray")], SCHEMA), "content", "n_rows"
    )
    trie = build_trie(turns_df)
    node_rows = trie.with_texts(turns_df).collect()
    nodes = {row.node: row for row in node_rows}

    def reconstruct_prefix(node: bytes) -> list[tuple]:
        return (
            [
                *reconstruct_prefix(nodes[node].parent),
                (nodes[node].role, nodes[node].text),
            ]
            if nodes[node].depth
            else []
        )

    expected = {n: [] for n in range(81)}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] or 0, row[2] or "")
    ):
        expected[conv_id].append((role or "", text or ""))
    assert {
        conv_id: reconstruct_prefix(node) for conv_id, node in trie.ends().collect()
    } == expected
    assert len(node_rows) == len(
        {
            tuple(turns[:depth])
            for turns in expected.values()
            for depth in range(len(turns) + 1)
        }
    )
