"""Removal of repeated byte strings against a plain search, on made-up texts."""

from __future__ import annotations

import random
from pathlib import Path

from panelcast.llm.repeated_spans import LENGTH, remove_repeats
from panelcast.session import checkpoint_root


def test_removal_equals_a_plain_search(spark):
    rng = random.Random(12)
    say = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [say(60), say(49), say(200), "ab" * 60]
    texts: list[str | None] = [say(rng.randint(0, 60)) + rng.choice(shared) + say(rng.randint(0, 90)) for _ in range(25)]
    texts += [texts[3], texts[3], None, "", "a" * 300, "a" * 70, shared[0] + shared[2] + shared[0]]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, kept binary")
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k : k + LENGTH] for k in range(len(data) - LENGTH + 1)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(LENGTH)}
        seen |= set(strings)
        row = found[i]
        assert bytes(row.kept) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), len(gone), sum(k - 1 not in gone for k in gone))
    assert remove_repeats(docs.limit(0)).count() == 0


def test_rows_that_share_a_key_or_have_none(spark):
    a, b = "".join(map(chr, range(32, 112))), "".join(map(chr, range(111, 31, -1)))
    rows = [(1, a), (1, a), (1, b + a), (2, "x" + b), (2, "short"), (None, a), (None, b)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans) for r in found) == [
        (0, 80, 0, 0), (0, 80, 0, 0), (1, 80, 0, 0), (1, 80, 0, 0), (1, 160, 0, 0), (2, 5, 0, 0), (2, 81, 80, 1)
    ]


def test_only_the_table_that_the_result_reads_stays_on_disk(spark):
    stored = Path(checkpoint_root(spark)) / "stored"
    before = set(stored.glob("*"))
    text = "".join(map(chr, range(32, 112)))
    left = remove_repeats(spark.createDataFrame([(1, text), (2, "x" + text)], "doc_id long, text string"))
    assert [path.name.rpartition("-")[0] for path in set(stored.glob("*")) - before] == ["repeats"]
    assert sorted((r.doc_id, r.n_removed) for r in left.collect()) == [(1, 0), (2, 80)]
