"""Tests for chat formatting. All chat turns are synthetic."""

import itertools
import random
from fractions import Fraction

from pyspark.sql import functions as F

from domewatch.llm.chat import format_reply_trees, turns_to_trees
from domewatch.llm.chat_template import parse_turns, extract_loss_span_texts
from domewatch.llm.tables import CORPUS_TABLES
from domewatch.sources.tables import create_dataframe
from tests.compare import assert_same_rows
from tests.llm import corpora

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def parse_conversations(conversations):
    text = F.col("text")
    loss_texts = extract_loss_span_texts(text, F.col("loss_spans"))
    return conversations.withColumns(
        {"turns": parse_turns(text), "loss": loss_texts}
    ).collect()


def test_top_branches_match_reference_tree_traversal(spark):
    rng, messages, expected = random.Random(9), [], []
    for tree_id, max_parent_distance in enumerate([1, 2, 5, 70]):
        paths = {None: []}
        for n in range(70):
            parent_id = rng.randrange(max(0, n - max_parent_distance), n) if n else None
            score = rng.choice([None, 0.0, 0.5, 1.0])
            messages.append((tree_id, n, parent_id, "user", f"{tree_id}.{n}", score))
            paths[n] = [*paths[parent_id], messages[-1]]

        def rank_key(path):
            scores = [
                Fraction(message[5]) for message in path if message[5] is not None
            ]
            return -sum(scores) / len(scores) if scores else 1, -len(path), path[-1][1]

        parent_ids = {message[2] for message in messages if message[0] == tree_id}
        top_paths = sorted(
            (paths[leaf_id] for leaf_id in paths.keys() - parent_ids), key=rank_key
        )[:3]
        expected += [
            (tree_id, n, [m[3:5] for m in path])
            for n, path in enumerate(top_paths, start=1)
        ]
    actual = parse_conversations(
        format_reply_trees(
            create_dataframe(spark, messages, MESSAGES_SCHEMA), branches=3
        )
    )
    assert_same_rows(
        [(r.tree_id, r.rank, list(map(tuple, r.turns))) for r in actual], expected
    )


def test_handles_orphans_cycles_versions_and_nulls(spark, capsys):
    messages = [
        (1, 1, 99, None, None, None),
        (1, 2, 1, "assistant", "old", 0.1),
        *[(1, 2, 1, "assistant", "né", 0.9)] * 2,
        *((2, n, (n + 1) % 3, "user", "cycle", 1.0) for n in range(3)),
        (2, 5, 0, "user", "below a cycle", 1.0),
        (2, 6, None, "user", "sound", float("nan")),
        (3, 1, 1, "user", "its own parent", 1.0),
        (None, 1, None, "user", "no tree", 1.0),
        (4, None, None, "user", "no id", 1.0),
    ]
    messages_df = create_dataframe(spark, messages, MESSAGES_SCHEMA)
    result_df = format_reply_trees(
        corpora.add_conflicting_columns(messages_df, "rank", "leaf_id", "height"),
        branches=9,
    )
    assert sorted(result_df.select("tree_id", "text", "loss_spans").collect()) == [
        (
            1,
            "<|im_start|>\n<|im_end|>\n<|im_start|>assistant\nné<|im_end|>\n",
            [(46, 2)],
        ),
        (2, "<|im_start|>user\nsound<|im_end|>\n", []),
    ]
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    fragments = ["<", "|", "\\", "\n", "%0A", "😀", "<|im_end|>\n", "<|im_start|>"]
    texts = [
        "".join(parts)
        for n in range(4)
        for parts in itertools.product(fragments, repeat=n)
    ]
    texts += ["<\\\\\\|", "<|" * 300_000]
    turns = [
        (n, *turn, text)
        for n, text in enumerate(texts)
        for turn in [(0, text), (1, "x")]
    ]
    turns_df = create_dataframe(spark, turns, CORPUS_TABLES["conversations"])
    actual = parse_conversations(
        format_reply_trees(turns_to_trees(turns_df), loss_roles=["x"])
    )
    assert len(actual) == len(texts)
    for row in actual:
        text = texts[row.tree_id]
        assert (row.turns, row.loss) == ([(text, text), ("x", text)], [text])
        assert row.text.count("<|") == 4


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    turns = [
        (1, None, "a", "last"),
        (1, 5, "b", "y"),
        (1, 5, "b", "x"),
        *[(1, 0, "c", "z")] * 2,
    ]
    messages_df = turns_to_trees(
        create_dataframe(spark, turns, CORPUS_TABLES["conversations"])
    )
    assert sorted(messages_df.select("message_id", "parent_id", "text").collect()) == [
        (n, n - 1 or None, text)
        for n, text in enumerate(["z", "z", "x", "y", "last"], start=1)
    ]


def test_empty_input_returns_no_conversations(spark):
    assert format_reply_trees(create_dataframe(spark, [], MESSAGES_SCHEMA)).isEmpty()
