"""Removal of byte strings that already stand in an earlier document.

Texts are cut into runs: neighbouring strings of LENGTH bytes whose smallest gram hash, their mark, is
the same.  Equal strings have equal marks, so a mark found in one document only settles all its
strings.  Among the rest, runs that repeat as a whole are settled by their first document; single
strings are compared only where different runs share a mark, which is at the ends of a repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.textblocks import span_hashes, text_blocks, windows
from panelcast.session import passing_tables, stored, table_path

LENGTH = 50
GRAM = 24
# A run has at most as many strings as a long has bits; ``place`` is its start times this, plus its strings less one.
RUN = 64
# Runs are shuffled in so many shares, one after the other, so that only one share's shuffle files are on disk.
SHARES = 2


def _share(rows: DataFrame, share: int) -> DataFrame:
    """The rows of every SHARES-th mark."""
    return rows.where(F.pmod(F.shiftright("mark", 16), F.lit(SHARES)) == share)


def _runs(texts: DataFrame, kind: str) -> DataFrame:
    """Mark, content hash, key and place of every run."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, data, bounds in text_blocks(batch.column("text"), 1 << 17):
                first, text = windows(bounds, LENGTH)
                if len(first) == 0:
                    continue
                at = np.arange(len(data) - GRAM + 1)
                least, reach, wanted = span_hashes(data, at, at + GRAM), 1, LENGTH - GRAM + 1
                while reach < wanted:
                    step = min(reach, wanted - reach)
                    least, reach = np.minimum(least[:-step], least[step:]), reach + step
                # Marks only gather candidates, so 48 bits do; zeros compress in the shuffle.
                marks = least[first] >> np.uint64(16) << np.uint64(16)
                new = np.flatnonzero(np.concatenate([[True], (marks[1:] != marks[:-1]) | (text[1:] != text[:-1])]))
                size = np.diff(np.append(new, len(first)))
                parts = -(-size // RUN)
                part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                size = np.minimum(np.repeat(size, parts) - part * RUN, RUN)
                new = np.repeat(new, parts) + part * RUN
                start = first[new]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(marks[new].view(np.int64)),
                        pa.array(span_hashes(data, start, start + size + LENGTH - 1).view(np.int64)),
                        batch.column("key").take(pa.array(lo + text[new])),
                        pa.array((start - bounds[text[new]]) * RUN + size - 1),
                    ],
                    ["mark", "run", "key", "place"],
                )

    return texts.mapInArrow(cut, f"mark bigint, run bigint, key {kind}, place bigint")


def _standing(data: np.ndarray, runs: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which ``runs`` stand in this text, not in another one with its key, with their starts and ends."""
    start, more = np.divmod(runs.field("place").to_numpy(), RUN)
    end = start + more + LENGTH
    rows = np.flatnonzero(end <= len(data))
    rows = rows[span_hashes(data, start[rows], end[rows]).view(np.int64) == runs.field("run").to_numpy()[rows]]
    return rows, start[rows], end[rows]


def _run_bytes(texts: DataFrame, kind: str) -> DataFrame:
    """The bytes of every run listed in the document's ``runs``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, found = [], []
            for row in range(len(batch)):
                data, runs = batch.column(1)[row].as_py().encode(), batch.column(2)[row].values
                rows, start, end = _standing(np.frombuffer(data, np.uint8), runs)
                parts += [data[a:b] for a, b in zip(start.tolist(), end.tolist())]
                found.append((np.full(len(rows), row), *(runs.field(name).to_numpy()[rows] for name in ("mark", "run"))))
                if len(parts) >= 1 << 15 or row == len(batch) - 1:
                    row_of, marks, hashes = map(np.concatenate, zip(*found))
                    columns = [pa.array(marks), pa.array(hashes), batch.column(0).take(pa.array(row_of)), pa.array(parts, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["mark", "run", "key", "part"])
                    parts, found = [], []

    return texts.mapInArrow(cut, f"mark bigint, run bigint, key {kind}, part binary")


def _differ(rows: DataFrame, by: list[str], value: str, *kept: Column) -> DataFrame:
    """The groups in which ``value`` is not always the same; counted before anything is shuffled."""
    groups = rows.groupBy(*by).agg(F.min(value).alias("low"), F.max(value).alias("high"))
    return groups.where("low < high").select(*by, *kept)


def _repeated_runs(texts: DataFrame, kind: str, store: Callable[[DataFrame, str], DataFrame]) -> list[DataFrame]:
    """Key, hash and place of every run that repeats an earlier document, and which strings go, as bits; by share."""
    runs = _runs(texts, kind)
    with passing_tables() as keep:
        # Tables with one row a key are hashed where they are joined, so that the long side needs no sort.
        with passing_tables() as keep_briefly:
            marks = keep_briefly(_differ(runs, ["mark"], "key"), "shared-marks")
            shared = lambda k: _share(runs, k).join(_share(marks, k).hint("shuffle_hash"), "mark")
            runs = reduce(DataFrame.unionByName, [keep(shared(k), "shared-runs") for k in range(SHARES)])
        firsts = runs.groupBy("mark", "run").agg(F.min(F.struct("key", "place")).alias("first"))
        firsts = keep(firsts.select("mark", "run", "first.*"), "first-runs")

        with passing_tables() as keep_briefly:
            ends = firsts.join(_differ(firsts, ["mark"], "key").hint("shuffle_hash"), "mark")
            ends = ends.groupBy("key").agg(F.collect_list(F.struct("mark", "run", "place")).alias("runs"))
            parts = keep_briefly(_run_bytes(texts.join(ends, "key").select("key", "text", "runs"), kind), "run-ends")
            hashes = F.expr(f"transform(sequence(1, length(part) - {LENGTH - 1}), i -> xxhash64(substring(part, i, {LENGTH})))")
            strings = parts.select("mark", "run", "key", F.posexplode(hashes).alias("at", "string"))

            def judged(k: int) -> DataFrame:
                own = _share(strings, k)
                owners = keep_briefly(_differ(own, ["mark", "string"], "key", F.col("low").alias("owner")), "shared-strings")
                later = own.join(owners.hint("shuffle_hash"), ["mark", "string"]).where("key > owner")
                return keep(later.groupBy("mark", "run").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("bits")), "known-ends")

            known = reduce(DataFrame.unionByName, map(judged, range(SHARES)))

        def gone(k: int) -> DataFrame:
            owned = _share(firsts, k).withColumnRenamed("key", "owner").drop("place")
            owned = owned.join(known.hint("shuffle_hash"), ["mark", "run"], "left")
            later = _share(runs, k).join(owned.hint("shuffle_hash"), ["mark", "run"])
            return later.select("key", "run", "place", F.expr("if(key > owner, -1L, bits)").alias("bits")).where("bits != 0")

        return [store(gone(k), "repeated-runs") for k in range(SHARES)]


def _repeats(texts: DataFrame, kind: str) -> DataFrame:
    """Per document that repeats an earlier one, its runs' places and which of their strings go, as bits."""
    with passing_tables() as keep:
        places = reduce(DataFrame.unionByName, _repeated_runs(texts, kind, keep))
        places = places.groupBy("key").agg(F.collect_set(F.struct("run", "place", "bits")).alias("gone"))
        return stored(places, "repeats")


def _covered(data: np.ndarray, gone: pa.StructArray | None) -> np.ndarray:
    """Marks the bytes of a text that lie in a string that goes."""
    cover = np.zeros(len(data) + 1, np.int32)
    if gone is not None:
        rows, start, end = _standing(data, gone)
        bits = gone.field("bits").to_numpy()[rows]
        whole = bits == -1
        np.add.at(cover, start[whole], 1)
        np.subtract.at(cover, end[whole], 1)
        start, bits = start[~whole], bits[~whole]
        row, at = np.nonzero(bits[:, None] >> np.arange(RUN) & 1)
        np.add.at(cover, start[row] + at, 1)
        np.subtract.at(cover, start[row] + at + LENGTH, 1)
    return np.cumsum(cover)[:-1] > 0


def remove_repeats(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Removes every byte covered by a string of LENGTH bytes that also starts in a document with a smaller key.

    One row per input row: key, ``kept`` (the bytes left, in order), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (runs removed).  Strings are judged on the input texts, and overlaps count.  A null
    text is empty; a row without a key neither loses bytes nor makes others lose any.  Rows that
    share a key, with the same text or others, take no bytes from each other.  Other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    gone = _repeats(texts.where("key is not null"), kind)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], np.zeros((3, len(batch)), np.int64)
            for row in range(len(batch)):
                data, runs = np.frombuffer(batch.column(1)[row].as_py().encode(), np.uint8), batch.column(2)[row]
                out = _covered(data, runs.values if runs.is_valid else None)
                kept.append(data[~out].tobytes())
                counts[:, row] = len(data), out.sum(), np.count_nonzero(np.diff(out.astype(np.int8), prepend=0) == 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), *map(pa.array, counts)],
                [key, "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return texts.join(gone, "key", "left").select("key", "text", "gone").mapInArrow(
        remove, f"`{key}` {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    )


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    left = remove_repeats(spark.read.parquet(table_path(sf_dir, "documents")))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
