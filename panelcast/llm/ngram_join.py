"""Groups of texts whose word n-grams overlap by a Jaccard similarity of 0.8 or more.

Texts with equal n-gram sets collapse first.  Minimum hashes then bring together all texts that may
be similar: a pair at the threshold is missed with a chance below one in 10**8.  Within such a
neighbourhood the texts are cut into tiles by size, since similar sets have similar sizes, and the
pairs of a tile are compared: hashed bitmaps bound the overlap from above by counting bits, and only
pairs that pass have their sorted sets intersected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.textblocks import (
    LOWER, WHITE_SPACE, mix, span_hashes, text_blocks, window_hashes, windows, word_spans,
)
from panelcast.session import stored, table_path

WORDS = 5
PERCENT = 80
BANDS, ROWS = 50, 5

# Work of one tile: n-grams, with each text counted as at least TEXT_WEIGHT of them.
TILE, TEXT_WEIGHT = 2_000_000, 500
# Up to so many keys, the candidates' keys are sent to every executor (8 bytes each).
MAX_SENT_KEYS = 2_000_000

_random = np.random.default_rng(17)
_FLIPS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def ngram_sets(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's n-grams; a shorter text is one n-gram, an empty one none."""
    data = LOWER[data]
    starts, ends, words = word_spans(data, bounds, WHITE_SPACE)
    hashes = span_hashes(data, starts, ends)
    first, _ = windows(words, WORDS)
    grams = window_hashes(hashes, first, WORDS)
    n_words = np.diff(words)
    grams_end = np.cumsum(np.maximum(n_words - WORDS + 1, 0))
    sets = []
    for n, word, end in zip(n_words.tolist(), words.tolist(), grams_end.tolist()):
        if n >= WORDS:
            sets.append(np.unique(grams[end - n + WORDS - 1 : end]))
        elif n:
            sets.append(window_hashes(hashes[word : word + n], np.zeros(1, int), n) + np.uint64(n))
        else:
            sets.append(grams[:0])
    return sets


def _contents(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Two hashes per non-empty set, which equal sets share; set k begins at ``at[k]``."""
    return np.column_stack([np.add.reduceat(mix(grams), at), np.bitwise_xor.reduceat(mix(~grams), at)]).view(np.int64)


def _signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two content hashes per non-empty set, and the hash of each band of minimum hashes."""
    grams = np.concatenate(sets)
    at = np.cumsum([0, *(len(s) for s in sets[:-1])])
    short = (grams >> np.uint64(32)).astype(np.uint32)
    bands = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band, np.uint64)
        for k in range(band * ROWS, band * ROWS + ROWS):
            key = mix(key + np.minimum.reduceat((short ^ _FLIPS[k]) * _FACTORS[k], at))
        bands[:, band] = key
    return _contents(grams, at), bands.view(np.int64)


def sign_texts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Key, ``n_shingles``, ``content`` (equal for equal sets) and ``bands`` of every row's text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, bounds in text_blocks(batch.column(1)):
                sets = ngram_sets(data, bounds)
                size = np.array([len(s) for s in sets])
                content, bands = np.zeros((hi - lo, 2), np.int64), np.zeros((hi - lo, BANDS), np.int64)
                if size.any():
                    content[size > 0], bands[size > 0] = _signatures([s for s in sets if len(s)])
                arrays = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]) for x in (content, bands)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(size), *(a.cast(pa.list_(pa.int64())) for a in arrays)],
                    [key, "n_shingles", "content", "bands"],
                )

    source = docs.select(key, "text")
    kind = source.schema[key].dataType.simpleString()
    return source.mapInArrow(sign, f"`{key}` {kind}, n_shingles bigint, content array<bigint>, bands array<bigint>")


def link_sets(
    sets: list[np.ndarray], side: np.ndarray, copies: np.ndarray, percent: int = PERCENT
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Compares non-empty sets: pairs that span the groups of similar ones, and every set's links.

    All similar pairs are found and count; the pairs returned are those that close no circle.  A link
    counts as often as the other set has ``copies``.  Sets on the same ``side`` are compared only if
    that side is 0.
    """
    n_links, pairs = np.zeros(len(sets), np.int64), []
    if len(sets) < 2:
        return pairs, n_links
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    size, side, copies = size[order], side[order], copies[order]
    # About two bits per n-gram of a middling set keep the bitmaps telling.
    bits = 1 << min(max(math.ceil(math.log2(2 * np.median(size))), 8), 14)
    maps = np.zeros((len(order), bits // 8), np.uint8)
    for row, i in enumerate(order):
        spot = np.unique(sets[i] & np.uint64(bits - 1)).astype(np.int64)
        maps[row] = np.packbits(np.bincount(spot, minlength=bits).astype(bool))
    maps = maps.view(np.uint64)
    # Numbered n-grams turn an intersection into look-ups in a table of flags.
    grams, numbers = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    own = np.split(numbers.astype(np.int32), np.cumsum(size)[:-1])
    member = np.zeros(len(grams), bool)
    group = np.arange(len(order))
    for i in range(1, len(order)):
        low = int(np.searchsorted(size[:i], -(-size[i] * percent // 100)))
        if low == i:
            continue
        # Every bit that only one map has stands for at least one n-gram that only one set has.
        apart = np.bitwise_count(maps[low:i] ^ maps[i]).sum(axis=1, dtype=np.int64)
        total = size[low:i] + size[i]
        overlap = (total - apart) // 2
        meet = (side[low:i] != side[i]) | (side[i] == 0)
        near = low + np.flatnonzero(meet & ((100 + percent) * overlap >= percent * total))
        if not len(near):
            continue
        member[own[i]] = True
        starts = np.cumsum(size[near]) - size[near]
        common = np.add.reduceat(member[np.concatenate([own[j] for j in near])], starts, dtype=np.int64)
        member[own[i]] = False
        near = near[100 * common >= percent * (size[near] + size[i] - common)]
        n_links[order[i]] += copies[near].sum()
        n_links[order[near]] += copies[i]
        for g, at in zip(*np.unique(group[near], return_index=True)):
            if g != group[i]:
                pairs.append((int(order[near[at]]), int(order[i])))
                group[group == g] = group[i]
    return pairs, n_links


def _tiles(members: DataFrame) -> DataFrame:
    """Adds ``tile``, the comparisons that a member takes part in, and its ``side`` there.

    A neighbourhood is one tile if it is small.  Otherwise it is cut into size bands and each band
    into parts; two parts meet in a tile if their bands are equal or adjacent.  There they are sides
    1 and 2.  Side 0 is a part or neighbourhood that meets itself, so every pair meets once.
    """
    weight = F.sum(F.col("n_shingles") + TEXT_WEIGHT)
    # Similar sizes differ by a quarter at most, so their bands differ by one at most.
    banded = members.withColumn("band", F.floor(F.log("n_shingles") / math.log(1.2501)).cast("int"))
    bands = banded.groupBy("component", "band").agg(weight.alias("weight"))
    plan = bands.groupBy("component").agg(
        F.map_from_entries(F.collect_list(F.struct("band", F.ceil(F.col("weight") / TILE).cast("int")))).alias("parts"),
        (F.sum("weight") <= TILE).alias("small"),
    )

    def meets(step: int) -> Column:
        """Tiles with all parts of the band ``step`` away."""
        mine, band = F.struct("band", "part"), F.col("band") + step
        others = F.sequence(F.lit(0), F.try_element_at("parts", band) - 1)
        other = lambda part: F.struct(band.alias("band"), part.alias("part"))
        pair = lambda part: F.struct(F.least(mine, other(part)).alias("a"), F.greatest(mine, other(part)).alias("b"))
        return F.coalesce(F.transform(others, pair), F.array())

    part = F.pmod(F.xxhash64("node"), F.element_at("parts", F.col("band"))).cast("int")
    placed = banded.join(plan, "component").withColumn("part", part)
    tiles = F.when(~F.col("small"), F.concat(meets(-1), meets(0), meets(1)))
    placed = placed.select(*members.columns, F.struct("band", "part").alias("mine"), F.explode_outer(tiles).alias("tile"))
    alone = F.col("tile").isNull() | (F.col("tile.a") == F.col("tile.b"))
    side = F.when(alone, 0).when(F.col("mine") == F.col("tile.a"), 1).otherwise(2)
    return placed.withColumn("side", side).drop("mine", "n_shingles")


def join_similar(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per input row: key, ``n_shingles``, ``component_id`` and ``n_links``.

    The component id is the smallest key that links reach, the row's own included.  ``n_links`` is the
    number of other rows with a similar text, each copy counted.  A text without words has no n-grams
    and links with nothing, and neither does a row without a key.  Rows that share a key are one
    document to the component id.  Other columns are ignored.
    """
    signed = stored(sign_texts(docs, key).withColumnRenamed(key, "node"), "signatures")
    filled = signed.where("n_shingles > 0 and node is not null")
    first = filled.groupBy("content", "n_shingles").agg(
        F.min("node").alias("node"), F.first("bands").alias("bands"), F.count("*").alias("copies")
    )
    first = stored(first, "distinct-sets")
    by_band = Window.partitionBy("band")
    meets = first.select("node", F.explode("bands").alias("band")).withColumn("hub", F.min("node").over(by_band))
    near = connected_components(meets.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    sizes = first.select("node", "n_shingles", "copies", F.col("content")[0].alias("code"))
    members = stored(_tiles(near.join(sizes, "node")), "tiles")

    keys = members.select(F.col("node").alias(key)).distinct()
    sent = F.broadcast(keys) if keys.count() <= MAX_SENT_KEYS else keys
    texts = docs.select(key, "text").join(sent, key, "left_semi").withColumnRenamed(key, "node")

    def compare(table: pa.Table) -> pa.Table:
        sets = [
            s for chunk in table.column("text").chunks for _, _, data, bounds in text_blocks(chunk)
            for s in ngram_sets(data, bounds)
        ]
        # Rows that share a key bring each other's texts and repeats along; each set is needed once.
        size = np.array([len(s) for s in sets])
        codes, wanted = np.zeros(len(sets), np.int64), table.column("code").to_numpy()
        grams = np.concatenate(sets)
        if len(grams):
            codes[size > 0] = _contents(grams, (np.cumsum(size) - size)[size > 0])[:, 0]
        rows = np.flatnonzero((size > 0) & (codes == wanted))
        rows = rows[np.unique(codes[rows], return_index=True)[1]]
        side, copies = (table.column(c).to_numpy()[rows] for c in ("side", "copies"))
        pairs, n_links = link_sets([sets[i] for i in rows], side, copies)
        pairs, linked = np.array(pairs, np.int64).reshape(-1, 2), np.flatnonzero(n_links)
        nodes = table.column("node").combine_chunks().take(pa.array(rows))
        return pa.table({
            "a": pa.chunked_array([nodes.take(pa.array(pairs[:, 0])), pa.nulls(len(linked), nodes.type)]),
            "b": pa.chunked_array([nodes.take(pa.array(pairs[:, 1])), pa.nulls(len(linked), nodes.type)]),
            "code": pa.chunked_array([pa.nulls(len(pairs), pa.int64()), pa.array(codes[rows][linked])]),
            "n": pa.chunked_array([pa.nulls(len(pairs), pa.int64()), pa.array(n_links[linked])]),
        })

    # A tile returns the links that span its groups, and how many links each set has in it.
    kind = signed.schema["node"].dataType.simpleString()
    tiled = texts.join(members, "node").groupBy("component", "tile")
    links = stored(tiled.applyInArrow(compare, f"a {kind}, b {kind}, code bigint, n bigint"), "links")
    groups = connected_components(links.where("a is not null").select("a", "b")).withColumnRenamed("component", "component_id")
    counts = links.where("code is not null").groupBy("code").agg(F.sum("n").alias("n"))
    grouped = first.select("content", "n_shingles", "node", "copies", F.col("content")[0].alias("code"))
    grouped = grouped.join(groups, "node", "left").join(counts, "code", "left").select(
        "content", "n_shingles", F.coalesce("component_id", "node").alias("component_id"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    keyed = F.col("node").isNotNull()
    return signed.join(grouped, ["content", "n_shingles"], "left").select(
        F.col("node").alias(key), "n_shingles", F.when(keyed, F.coalesce("component_id", "node")).alias("component_id"),
        F.when(keyed, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and its number of similar documents."""
    return join_similar(spark.read.parquet(table_path(sf_dir, "documents")))
