"""The prefix trie against a plain dictionary of all prefixes."""

import hashlib
import random

import pytest

from tablelearn.llm import conversation_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
           "saved_tokens", "ends_sha256")


def plain_trie(conversations):
    """Rows of the trie of ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {}
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    totals = {}
    for prefix in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children.get(prefix, [])]
        size = len(prefix[-1][1].encode()) if prefix else 0
        totals[prefix] = (sum(b[0] for b in below) or 1,
                          (len(members[prefix]) - 1) * size + sum(b[1] for b in below))
    for prefix, own in members.items():
        ends = sorted(c for c in own if len(conversations[c]) == len(prefix))
        yield (min(own), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(own),
               len(children.get(prefix, [])), *totals[prefix],
               hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())


def found(spark, conversations):
    # Clashing column names and a shuffled order must not matter.
    rows = [(c, k, role, text, 1, 2) for c, turns in conversations.items()
            for k, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, at int, value int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_trie.prefix_trie(turns, ids)
    assert tuple(got.columns) == COLUMNS
    return sorted(tuple(r) for r in got.collect())


@pytest.mark.parametrize("ids_in_text", [10_000, 2])
def test_trie_equals_dictionary_of_prefixes(spark, monkeypatch, ids_in_text):
    monkeypatch.setattr(conversation_trie, "IDS_IN_TEXT", ids_in_text)
    rng = random.Random(ids_in_text)
    # Made-up turns of few different texts, so that prefixes recur; some conversations are empty.
    conversations = {c - 20: [(rng.choice(["user", ""]), rng.choice(["é", "ab", ""]))
                              for _ in range(rng.randrange(6))] for c in range(120)}
    conversations |= {500 + c: [("user", "same")] * 37 + [("user", str(c % 3))] * (c % 4)
                      for c in range(12)}
    assert found(spark, conversations) == sorted(plain_trie(conversations))


def test_missing_values_and_repeated_turns(spark):
    rows = [(1, None, "user", "a"), (1, 0, None, None), (1, 0, None, None), (2, 3, "user", "a"),
            (None, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted(tuple(r) for r in conversation_trie.prefix_trie(turns).collect())
    assert got == sorted(plain_trie({1: [("user", "a"), ("", ""), ("", "")], 2: [("user", "a")]}))


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_trie(turns).collect() == []
