"""Reorders texts so that a model learns to fill in the middle from what stands before and after.

Two random cuts split a text into prefix, middle and suffix.  The output marks the three parts and
moves the middle to the end.  A whole batch is rearranged at once: the cuts are found by a scan,
every run of bytes between cuts moves by one distance, a difference array holds where that distance
changes, and its running sum gives each byte's place.  Writing bytes to their places makes the
outputs, and reading them from there restores the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.textblocks import per_text, text_blocks
from panelcast.session import table_path

# What stands before the prefix, the suffix and the middle in an output.
MARKS = ("<P>", "<S>", "<M>")
MARK = 3

FORMS = np.array(["plain", "psm", "spm"])
# The order of prefix (0), middle (1) and suffix (2) in the output of each form.
ORDERS = np.array([[0, 1, 2], [0, 2, 1], [2, 0, 1]])

_CODES = np.arange(256)
_LETTER = ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122))


def find_marks(data: np.ndarray) -> np.ndarray:
    """Where the three marks begin in ``data``; one may reach from one text into the next."""
    letter = np.isin(data[1:-1], [ord(m[1]) for m in MARKS])
    return np.flatnonzero((data[:-2] == ord("<")) & letter & (data[2:] == ord(">")))


def output_places(form: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's three parts begin among the outputs laid end to end, and the outputs' bounds.

    ``sizes`` has the bytes of prefix, middle and suffix of every text.
    """
    order = ORDERS[form]
    in_order = np.take_along_axis(sizes, order, 1) + MARK * (form > 0)[:, None]
    ends = np.cumsum(in_order).reshape(-1, 3)
    places = np.empty_like(sizes)
    np.put_along_axis(places, order, ends - np.take_along_axis(sizes, order, 1), 1)
    return places, np.concatenate([[0], ends[:, 2]])


def byte_places(sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The output place of every text byte, from the sizes and places of consecutive runs of bytes."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    steps = np.zeros(starts[-1] + 1, np.int64)
    # Empty runs begin where the next one does; adding keeps the last of them.
    np.add.at(steps, starts[:-1], np.diff(places.ravel() - starts[:-1], prepend=0))
    return np.arange(starts[-1]) + np.cumsum(steps)[:-1]


def split_units(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all units (a run of letters, or any other character), and each text's range of units."""
    letter = _LETTER[data]
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    starts = np.flatnonzero(begins)
    return np.append(starts, len(data)), np.searchsorted(starts, bounds)


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def _rearrange(batches: Iterator[pa.RecordBatch], rate: int, suffix_rate: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        draws = [np.asarray(batch.column(k)) for k in range(2, 6)]
        for lo, hi, data, bounds in text_blocks(batch.column(1)):
            starts, units = split_units(data, bounds)
            n = np.diff(units)
            first, second, change, swap = (d[lo:hi] for d in draws)
            cuts = np.sort([first % (n + 1), second % (n + 1)], axis=0)
            cuts = np.stack([bounds[:-1], *starts[units[:-1] + cuts], bounds[1:]], axis=1)
            marks = find_marks(data)
            text = np.searchsorted(bounds, marks, "right") - 1
            marked = np.zeros(hi - lo, bool)
            marked[text[marks + MARK <= bounds[text + 1]]] = True
            form = np.where((n == 0) | marked | (change % 100 >= rate), 0, np.where(swap % 100 < suffix_rate, 2, 1))
            sizes = np.diff(cuts, axis=1)
            places, ends = output_places(form, sizes)
            out = np.empty(ends[-1], np.uint8)
            out[byte_places(sizes.ravel(), places)] = data
            for part, mark in zip((0, 2, 1), MARKS):
                begin = places[form > 0, part]
                for k, byte in enumerate(mark.encode()):
                    out[begin - MARK + k] = byte
            chars = per_text((data & 0xC0) != 0x80, cuts.ravel())
            plain = form == 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, hi - lo), pa.array(n), pa.array(FORMS[form]),
                 pa.array(chars[::4], mask=plain), pa.array(chars[1::4], mask=plain), _strings(out, ends)],
                ["key", "n", "form", "prefix_chars", "middle_chars", "output"],
            )


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", seed: int = 1, rate: int = 90, suffix_rate: int = 20
) -> DataFrame:
    """Rearranges ``rate`` percent of the texts, ``suffix_rate`` percent of those with the suffix first.

    Returns ``key``; ``n``, the number of units a cut may fall between; ``form`` (``psm``: prefix,
    suffix, middle; ``spm``: suffix, prefix, middle; ``plain``: as it was); the characters of prefix
    and middle (null if plain); and ``output``.  Cuts depend on ``seed`` and the key alone, so rows
    that share a key are cut by the same draws, as are rows without one.  Null reads as empty; empty
    texts and texts that contain a mark stay plain.  Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    source = docs.select(key, "text", *draws)
    kind = source.schema[key].dataType.simpleString()
    out = source.mapInArrow(
        lambda batches: _rearrange(batches, rate, suffix_rate),
        f"key {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string",
    )
    return out.withColumnRenamed("key", key)


def _restore(output: pa.Array, form: pa.Array) -> pa.Array:
    codes = np.select([np.asarray(form) == f for f in FORMS], range(3), 0)
    parts = []
    for lo, hi, data, bounds in text_blocks(output):
        form = codes[lo:hi]
        moved = form > 0
        marks = find_marks(data)
        marks = marks[moved[np.searchsorted(bounds, marks, "right") - 1]].reshape(-1, 3)
        in_order = np.zeros((hi - lo, 3), np.int64)
        in_order[~moved, 0] = np.diff(bounds)[~moved]
        in_order[moved] = np.column_stack([marks[:, 1:], bounds[1:][moved]]) - marks - MARK
        sizes = np.empty_like(in_order)
        np.put_along_axis(sizes, ORDERS[form], in_order, 1)
        places, _ = output_places(form, sizes)
        parts.append(_strings(data[byte_places(sizes.ravel(), places)], np.concatenate([[0], np.cumsum(sizes.sum(1))])))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def restored_text(output: str, form: str) -> Column:
    """The text that ``fill_in_middle`` was given, rebuilt from its output and form alone."""
    return F.arrow_udf(_restore, "string")(output, form)


def middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's rearranged and restored text."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"),
    )
