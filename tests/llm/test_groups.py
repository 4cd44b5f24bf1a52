"""Near-duplicate groups, components and packing against brute force on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from panelcast.llm import ngram_join, packing
from panelcast.llm.components import connected_components


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 30)] + [(100, k) for k in range(50, 60)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(31)} | {k: 50 for k in [*range(50, 60), 100]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _linked(a: str | None, b: str | None) -> bool:
    sets = []
    for text in (a, b):
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    return bool(sets[0]) and 100 * len(sets[0] & sets[1]) >= 80 * len(sets[0] | sets[1])


def test_groups_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    texts: list[str | None] = [None, "", "One two", "one TWO", "one two three"]
    for _ in range(12):
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(rng.randint(30, 200))]
        for _ in range(6):
            words = [*words]
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    texts += [texts[9], texts[9], texts[20]]
    n_links = [sum(_linked(a, b) for j, b in enumerate(texts) if i != j) for i, a in enumerate(texts)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and _linked(texts[i], texts[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    for tile in (ngram_join.TILE, 2000):  # whole neighbourhoods, and ones cut into many tiles
        monkeypatch.setattr(ngram_join, "TILE", tile)
        found = {r.doc_id: r for r in ngram_join.join_similar(docs).collect()}
        assert [found[i].component_id for i in range(len(texts))] == group
        assert [found[i].n_links for i in range(len(texts))] == n_links
    assert ngram_join.join_similar(docs.limit(0)).count() == 0


def test_links_of_rows_that_share_a_key(spark):
    long = [f"w{i}" for i in range(60)]
    texts = [" ".join(long), " ".join([*long, "x"]), " ".join([*long, "x", "y"]), "something else"]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[3]), (2, texts[1]), (3, texts[2]), (None, texts[0])]
    found = ngram_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.n_links) for r in found) == [
        (0, 56, 0), (1, 1, 0), (1, 56, 3), (1, 56, 3), (2, 57, 3), (3, 58, 3)
    ]


def _fewest(items: list[int], capacity: int) -> int:
    best = len(items)

    def place(i: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for k in {room: k for k, room in enumerate(bins) if room + items[i] <= capacity}.values():
            place(i + 1, [*bins[:k], bins[k] + items[i], *bins[k + 1 :]])
        place(i + 1, [*bins, items[i]])

    items = sorted(items, reverse=True)
    place(0, [])
    return best


def test_small_packings_are_optimal():
    rng = random.Random(1)
    for _ in range(150):
        capacity = rng.choice([10, 20, 50, 100])
        items = [rng.randint(max(1, capacity // 8), capacity * 3 // 5) for _ in range(rng.randint(1, 10))]
        packed = packing.complete_bins(Counter(items), capacity)
        assert Counter(n for pattern, copies in packed.items() for n in pattern * copies) == Counter(items)
        assert max(map(sum, packed)) <= capacity and sum(packed.values()) == _fewest(items, capacity)


def test_pieces_hold_the_tokenizers_ids_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up words of two letters that one polynomial hash cannot tell apart.
    twins = ["".join("ab"[(k.bit_count() + one) % 2] for k in range(2048)) for one in (0, 1)]
    texts = [*twins, "don't stop!'s <|endoftext|> x", "E\u0301a—!b, it's 12ab", "", None, " \n", "İI ß! x'’s", "word " * 700, "THE!!'TIS '!a", "a\x85b!c"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, piece int")
    rows = packing.pack_documents(docs, path, capacity=256).collect()
    found = {(r.doc_id, r.start): (r.length, r.ids) for r in rows}
    tokenizer, wanted = Tokenizer.from_file(path), {}
    for i, text in enumerate([*texts, texts[0]]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 256):
            wanted[i, k] = (len(ids[k : k + 256]), ids[k : k + 256])
    assert found == wanted
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_packed_table_has_a_checksum_of_the_ids(spark, scratch_dir):
    texts = ["one two three", "", "word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_table(spark, scratch_dir).collect()
    assert rows[0].__fields__ == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    for r in rows:
        ids = np.array([*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 0], np.uint32)
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
