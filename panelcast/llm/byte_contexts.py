"""Variable-order models of bytes: contexts of up to two bytes, counted over a corpus and scored by table.

Every byte value is a symbol of its own; only A-Z count as a-z.  Spark counts the contexts as rows, so
what is gathered grows with the variety of the corpus, up to 2**24 rows a class.  A scoring table has one
page of 256 values for each context that occurred, at most 65,792 pages (67 MB) a class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.textblocks import LOWER, text_blocks

SYMBOLS = 256
CONTEXTS = SYMBOLS**2
BEFORE_TEXT = 0x20  # a text begins as if after spaces


def context_codes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each byte as a number below 2**24: the two bytes before it in its text, then itself."""
    symbols = LOWER[data].astype(np.uint32)
    codes = symbols.copy()
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    for back in (1, 2):
        before = np.full(len(data), BEFORE_TEXT, np.uint32)
        before[back:] = symbols[:-back]
        before[place < back] = BEFORE_TEXT
        codes |= before << np.uint32(8 * back)
    return codes


def count_contexts(docs: DataFrame, text: str, by: str) -> DataFrame:
    """Occurrences of every byte with its context, per value of the string column ``by``: (by, code, n).

    Rows with a null in either column are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = batch.column(1).dictionary_encode()
            own = classes.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
            for lo, hi, data, bounds in text_blocks(batch.column(0)):
                codes = context_codes(data, bounds) | np.repeat(own[lo:hi], np.diff(bounds)) << np.uint64(24)
                found, n = np.unique(codes, return_counts=True)
                names = classes.dictionary.take(pa.array((found >> np.uint64(24)).astype(np.int64)))
                code = pa.array((found & np.uint64(0xFFFFFF)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([names, code, pa.array(n.astype(np.int64))], ["by", "code", "n"])

    rows = docs.where(F.col(text).isNotNull() & F.col(by).isNotNull()).select(text, by)
    return rows.mapInArrow(count, "by string, code int, n bigint").groupBy("by", "code").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class ContextTable:
    """A value for every byte after every context, per class: ``page`` finds the context's page in ``values``."""

    names: list[str]
    page: np.ndarray
    values: np.ndarray

    def sums(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sum of each text's values, with a column per class."""
        codes = context_codes(data, bounds)
        places = self.page[codes >> np.uint32(8)] * SYMBOLS + (codes & np.uint32(0xFF))
        out = np.zeros((len(bounds) - 1, len(self.names)))
        for k, values in enumerate(self.values):
            total = np.concatenate([[0.0], np.cumsum(values[places], dtype=float)])
            out[:, k] = total[bounds[1:]] - total[bounds[:-1]]
        return out


def learn_table(counts: DataFrame, even: float, blend: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> ContextTable:
    """Table over all classes in ``counts``, built from order zero up.

    ``blend(seen, shorter)`` gives a context's values from its counts and the next shorter context's
    values; ``even`` is the value of a byte of which nothing is known.
    """
    rows = counts.toArrow()
    by = np.asarray(rows["by"].to_pylist(), object)
    codes, n = rows["code"].to_numpy().astype(np.int64), rows["n"].to_numpy()
    names, seen = sorted(set(by)), np.unique(codes >> 8)
    page = np.arange(CONTEXTS) % SYMBOLS  # a context that never occurred has the page of its last byte
    page[seen] = SYMBOLS + np.arange(len(seen))
    values = np.zeros((len(names), (SYMBOLS + len(seen)) * SYMBOLS), np.float32)
    for k, name in enumerate(names):
        own, times = codes[by == name], n[by == name]
        total = lambda places, pages: np.bincount(places, times, pages * SYMBOLS).reshape(pages, SYMBOLS)
        none = blend(total(own & 0xFF, 1), np.full((1, SYMBOLS), even))
        one = blend(total(own & 0xFFFF, SYMBOLS), np.repeat(none, SYMBOLS, axis=0))
        two = blend(total((page[own >> 8] - SYMBOLS) * SYMBOLS + (own & 0xFF), len(seen)), one[seen & 0xFF])
        values[k] = np.concatenate([one, two]).ravel()
    return ContextTable(names, page, values)
