"""Spelling variants against a comparison of all pairs of words."""

import collections
import random
import re

import numpy as np

from tablelearn.llm import spelling_variants as sv


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def plain_variants(texts):
    counts = collections.Counter(
        "".join(c.lower() if c.isascii() else c for c in word) for text in texts
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    rows = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        form = best if best and counts[best] >= 10 * n else None
        rows[word] = [form, n, len(near), counts[form] if form else None]
    for word, (form, n, near, form_n) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        yield word, form, root, n, near, form_n


def test_variants_equal_full_comparison(documents):
    rng = random.Random(6)
    words = ["".join(rng.choice("abÉé") for _ in range(rng.randrange(6, 10))) for _ in range(40)]
    texts = [None, "", "12 ... short", "ÀAAAAAAA àaaaaaaa", "x" * 50_000, "x" * 50_000]
    for word in words:  # counts of 2, 20 and 200 make chains of forms
        twin = list(word)
        twin[rng.randrange(len(word))] = rng.choice("abÉé")
        texts += [f"{word} " * 20 + "".join(twin) * 2, " ".join(["".join(twin).upper()] * 200)]
        texts += [f"{word[:3]}{word[4:]}, {word}b;" * 2]
    got = sv.spelling_variants(documents(list(enumerate(texts)))).collect()
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, plain_variants(texts)))
    assert any(r.root != r.form for r in got if r.form)


def test_neighbourhood_has_every_edit_once():
    rng = np.random.default_rng(8)
    for length in range(1, 7):
        symbols = rng.integers(1, 4, (5, length)).astype(np.uint64)
        keys = {}
        for rows, found in sv.neighbourhood(symbols):
            for row, key in zip(rows.tolist(), found.tolist()):
                keys.setdefault(row, []).append(key)
        alphabet = range(1, sv.SYMBOLS + 1)
        for row, own in enumerate(symbols.tolist()):
            want = {tuple(own)}
            want |= {tuple(own[:k] + own[k + 1:]) for k in range(length)}
            want |= {tuple(own[:k] + [c] + own[k + 1:]) for k in range(length) for c in alphabet}
            want |= {tuple(own[:k] + [c] + own[k:]) for k in range(length + 1) for c in alphabet}
            exact = {int(next(sv.neighbourhood(np.array([w], dtype=np.uint64).reshape(1, -1)))[1][0])
                     for w in want}
            assert sorted(keys[row]) == sorted(exact)


def test_no_documents(documents):
    assert sv.spelling_variants(documents([])).collect() == []
