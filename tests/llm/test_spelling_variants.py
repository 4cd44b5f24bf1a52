"""Spelling variants against a comparison of all words, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from panelcast.llm import spelling_variants as sv


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_composition_accepts_exactly_the_near_pairs():
    rng = random.Random(1)
    for _ in range(300):
        words = {"".join(rng.choices("abç", k=rng.randint(0, 6))) for _ in range(rng.randint(0, 40))}
        found = [tuple(sorted(p)) for p in sv.one_edit_pairs(list(words))]
        assert sorted(found) == sorted((a, b) for a in words for b in words if a < b and _one_edit(a, b))


def test_equal_states_are_kept_once():
    acceptor = sv.Acceptor(sorted(a + b + "ing" for a in "abcd" for b in "xyz"))
    assert len(acceptor.final) == 6
    assert sv.Acceptor([]).final == [False]


def _plain_version(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return sorted(rows)


@pytest.mark.parametrize("acceptor_words", [20_000, 15])
def test_variants_equal_a_plain_comparison(spark, monkeypatch, acceptor_words):
    monkeypatch.setattr(sv, "ACCEPTOR_WORDS", acceptor_words)  # one acceptor and many
    rng = random.Random(7)
    stems = ["".join(rng.choices("abcdeéÀ", k=rng.randint(5, 12))) for _ in range(25)] + ["a" * n for n in (6, 7, 8, 2000, 2001)]
    words = []
    for stem in stems:
        for copies in (200, 30, 6, 5, 5, 4):
            words += [stem] * copies
            k = rng.randrange(len(stem))
            stem = stem[:k] + rng.choice(["", "b", stem[k] + "c"]) + stem[k + 1 :]
    rng.shuffle(words)
    texts = [rng.choice([" ", "-", "\n1", "Ā"]).join(words[k : k + 40]) for k in range(0, len(words), 40)]
    texts += [None, "", texts[0], texts[1].upper()]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    assert sorted(map(tuple, sv.spelling_variants(docs).collect()), key=lambda r: r[0]) == _plain_version(texts)


def test_empty_table_and_ratio(spark):
    docs = spark.createDataFrame([("x",)], "text string")
    assert sv.spelling_variants(docs.limit(0)).count() == sv.spelling_variants(docs).count() == 0
    with pytest.raises(ValueError):
        sv.spelling_variants(docs, ratio=1)
