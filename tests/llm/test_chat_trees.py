"""Prefix trees of conversations: round trip, shared turns and attention."""

from __future__ import annotations

import hashlib
import os
import posixpath
from collections import defaultdict

import pytest

from tests.conftest import scale_folder
from tillbook.llm.chat_trees import build_trees, format_turn, parse_turn, read_conversations

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts that imitate control strings.
TRICKS = ["", "</turn>\n", "\\", "\\</turn>", "<turn user>\nhi</turn>\n", "\\\\<", "<|endoftext|>", "é\n\n  ok ", "a>b\\"]


@pytest.mark.parametrize("text", TRICKS)
def test_escapes(text):
    assert parse_turn("".join(format_turn(text, text))) == (text, text)


def check(conversations):
    trees = build_trees(conversations, PATH)
    rows = defaultdict(list)
    for r in conversations.collect():
        rows[r.conv_id].append((r.turn is not None, r.turn or 0, r.role is not None, r.role or "", r.text is not None, r.text or ""))
    expected = []
    for conv_id, turns in rows.items():
        turns = [(t[3], t[5]) for t in sorted(turns)]
        loss = "".join(text for role, text in turns if role == "assistant")
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        formatted = sum(len("".join(format_turn(*t))) for t in turns)
        expected.append((str(conv_id), len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)), len(loss), digest(loss), formatted))
    got = [(str(r.conv_id), *r[1:]) for r in read_conversations(trees, PATH).collect()]
    assert sorted(got) == sorted(expected)
    return trees


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table(spark, scale):
    check(spark.read.parquet(posixpath.join(scale_folder(scale), "conversations.parquet")))


def test_shared_turns_and_attention(spark):
    talks = {1: "abc", 2: "abd", 3: "ab", 4: "abc", 5: "ax", 6: "q", 7: "abdef", None: "ab"}
    rows = [(c, i, "assistant" if i % 2 else "user", x * 9, "z") for c, talk in talks.items() for i, x in enumerate(talk)]
    rows += [(8, i, None if i % 2 else "assistant", t, "z") for i, t in enumerate(TRICKS)] + [(9, None, "user", None, "z")] * 2
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(3)
    trees = check(frame)
    turns = sorted(trees.turns.collect(), key=lambda r: r.start)
    assert len(turns) == len("a ab abc abd abde abdef ax q".split()) + len(TRICKS) + 2
    assert [r.start for r in turns] == [sum(t.length for t in turns[:i]) for i in range(len(turns))]
    by_node = {r.node: r for r in turns}
    paths = defaultdict(list)
    for r in sorted(trees.paths.collect(), key=lambda r: r.depth):
        paths[r.tree].append(by_node[r.node])
    for path in paths.values():
        for i, turn in enumerate(path):
            seen = {x for a, b in turn.ancestors for x in range(a, b)}
            assert seen == {x for t in path[:i] for x in range(t.start, t.start + t.length)}
            assert turn.position == len(seen)
            assert all(a[1] < b[0] for a, b in zip(turn.ancestors, turn.ancestors[1:]))
    none = build_trees(frame.limit(0), PATH)
    assert none.turns.count() == read_conversations(none, PATH).count() == 0
