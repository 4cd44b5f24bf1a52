"""Packing of tokenized documents into fixed-length training sequences.

Documents are tokenized and cut into pieces of at most one sequence.  Pieces of equal length are
interchangeable, so the packing problem is a histogram with one entry per length, whatever the
corpus size.  Bin completion solves it: fill the sequence of the longest piece left with an
undominated set of others, branch over such fillings, and prune by the waste that a better
solution can still afford, with best-fit packing as the first incumbent.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.textblocks import LOWER, WHITE_SPACE, span_hashes, text_blocks, word_spans
from panelcast.session import stored, table_path

CAPACITY = 2048
END_OF_TEXT = 0

Pattern = tuple[int, ...]


# ---------------------------------------------------------------- bin completion on a histogram


def best_fit(counts: dict[int, int], capacity: int) -> dict[Pattern, int]:
    """Best-fit decreasing: each piece, longest first, goes where it leaves the least room."""
    open_bins: dict[int, dict[Pattern, int]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted(r for r in open_bins if r >= length):
            # A bin may take several pieces of this length in turn.
            while left and room >= length and open_bins.get(room):
                pattern, copies = open_bins[room].popitem()
                fits = min(room // length, left)
                used = min(copies, left // fits)
                if copies > used:
                    open_bins[room][pattern] = copies - used
                left -= used * fits
                filled = open_bins.setdefault(room - fits * length, {})
                longer = pattern + (length,) * fits
                filled[longer] = filled.get(longer, 0) + used
        for fits in (capacity // length, left % (capacity // length)):
            if fits and left >= fits:
                bins = open_bins.setdefault(capacity - fits * length, {})
                pattern = (length,) * fits
                bins[pattern] = bins.get(pattern, 0) + left // fits
                left %= fits
    packed: dict[Pattern, int] = {}
    for bins in open_bins.values():
        for pattern, copies in bins.items():
            packed[pattern] = packed.get(pattern, 0) + copies
    return packed


def _reachable(lengths: list[int], counts: dict[int, int], room: int) -> list[int]:
    """Bit sets of the sums that the first k of ``lengths`` reach, for every k, up to ``room``."""
    reach, full = [1], (1 << (room + 1)) - 1
    for length in lengths:
        sums, left, step = reach[-1], min(counts[length], room // length), 1
        while left:
            step = min(step, left)
            sums |= (sums << (step * length)) & full
            left, step = left - step, step * 2
        reach.append(sums)
    return reach


def fillings(counts: dict[int, int], room: int) -> Iterator[Pattern | None]:
    """Undominated fillings of ``room``, least waste first, with longer pieces first.

    A filling is dominated if a piece could be added, or exchanged for a longer one that is left;
    None stands for each of those, so that a search can count them.
    """
    lengths = sorted(n for n, c in counts.items() if c and n <= room)
    reach = _reachable(lengths, counts, room)

    def exact(total: int, k: int) -> Iterator[Pattern]:
        if total == 0:
            yield ()
            return
        while k and not (lengths[k - 1] <= total):
            k -= 1
        if k == 0 or not reach[k] >> total & 1:
            return
        length = lengths[k - 1]
        for n in range(min(counts[length], total // length), -1, -1):
            if reach[k - 1] >> (total - n * length) & 1:
                for rest in exact(total - n * length, k - 1):
                    yield (length,) * n + rest

    def dominated(filling: Pattern, waste: int) -> bool:
        left = {n for n in lengths if counts[n] > filling.count(n)}
        return any(n <= waste for n in left) or any(f < n <= f + waste for f in set(filling) for n in left)

    for total in range(room, -1, -1):
        if reach[-1] >> total & 1:
            for filling in exact(total, len(lengths)):
                yield None if total < room and dominated(filling, room - total) else filling


def complete_bins(counts: dict[int, int], capacity: int, effort: int = 5000) -> dict[Pattern, int]:
    """Packs ``counts`` pieces of each length into as few bins as found: patterns and their copies.

    Ends when no better solution can exist, or after looking at ``effort`` fillings; what it returns
    is always complete and never worse than best fit.
    """
    counts = {n: c for n, c in counts.items() if c}
    best = best_fit(counts, capacity)
    total = sum(n * c for n, c in counts.items())
    bound = max(-(-total // capacity), sum(c for n, c in counts.items() if 2 * n > capacity))
    best_bins = sum(best.values())
    # Each level has the number of fillings it has tried and the one that is taken from the counts.
    stack: list[tuple[int, tuple[Pattern, int] | None]] = [(0, None)]
    used, wasted, spent = 0, 0, 0

    def choices() -> Iterator[tuple[Pattern, int] | None]:
        longest = max(n for n, c in counts.items() if c)
        left = {n: c - (n == longest) for n, c in counts.items()}
        for filling in fillings(left, capacity - longest):
            if filling is None:
                yield None
                continue
            pattern = (longest, *filling)
            most = min(counts[n] // pattern.count(n) for n in set(pattern))
            yield pattern, most
            if most > 1:
                yield pattern, 1

    def take(pattern: Pattern, copies: int) -> None:
        nonlocal used, wasted
        for n in pattern:
            counts[n] -= copies
        used, wasted = used + copies, wasted + copies * (capacity - sum(pattern))

    # Only the top level keeps its fillings in memory; others find theirs again when they are back on top.
    options = None
    while stack and best_bins > bound and spent < effort:
        tried, taken = stack.pop()
        if taken:
            take(taken[0], -taken[1])
        options = options or islice(choices(), tried, None)
        option = next(options, ())
        if option == ():
            options = None
            continue
        spent += 1
        # A better solution has at most best_bins - 1 bins, which bounds its total waste.
        most_waste = (best_bins - 1) * capacity - total - wasted
        if option is None or option[1] * (capacity - sum(option[0])) > most_waste:
            stack.append((tried + 1, None))
            continue
        take(*option)
        stack.append((tried + 1, option))
        if any(counts.values()):
            stack.append((0, None))
            options = None
        elif used < best_bins:
            best_bins, best = used, {}
            for _, step in stack:
                best[step[0]] = best.get(step[0], 0) + step[1]
    return best


# ---------------------------------------------------------------- tokenized pieces


class WordIds:
    """Token ids of the distinct words that one Python worker has met.

    Most words of a batch are repeats, so only new ones go through the tokenizer.  The memory is
    emptied when it holds ``limit`` words.
    """

    def __init__(self, path: str, limit: int = 1_500_000):
        # A task has one core, so threads of the tokenizer's own would only add memory and waiting.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # A byte-level vocabulary writes every byte of a token as one character, and may mark a word's end.
        vocabulary, mark = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix or ""
        self.size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.size[list(vocabulary.values())] = [len(token.removesuffix(mark)) for token in vocabulary]
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and the ids of all words in a row."""
        text = " ".join(words)
        if text.isascii() and not any(s.decode() in text for s in self.special):
            # One call for many words is faster.  Plain characters stay one byte each, so the sizes of
            # the tokens tell where each word ends.
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.searchsorted(np.cumsum(self.size[ids]), np.cumsum([len(w) for w in words]), "right")
            return np.diff(ends, prepend=0).astype(np.int32), ids
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.fromiter(map(len, encoded), np.int32, len(encoded))
        return count, np.fromiter(chain.from_iterable(encoded), np.uint32, int(count.sum()))

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Rows of ``first`` and ``count`` for every word ``data[start:end]``."""
        hashes = span_hashes(data, starts, ends)
        # Long repetitive words can share that hash, so they get one more.
        for k in np.flatnonzero(ends - starts > 64).tolist():
            hashes[k] ^= np.uint64(zlib.crc32(data[starts[k] : ends[k]]) << 32)
        keys, where, back = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        if len(self.keys):
            known = self.keys[np.minimum(place, len(self.keys) - 1)] == keys
        if not known.all():
            if len(self.keys) > self.limit:
                self.clear()
                known[:] = False
            text = data.tobytes()
            new = where[~known]
            words = [text[s:e].decode("utf-8", "replace") for s, e in zip(starts[new].tolist(), ends[new].tolist())]
            plain = np.fromiter(map(str.isascii, words), bool, len(words))
            order = np.argsort(~plain, kind="stable")
            # Full encodings are large, so only a few thousand exist at a time.
            parts = [
                self.encode([words[i] for i in rows[k : k + 8192].tolist()])
                for rows in (order[: plain.sum()], order[plain.sum() :]) for k in range(0, len(rows), 8192)
            ]
            count, flat = (np.concatenate(c) for c in zip(*parts))
            first = len(self.ids) + np.cumsum(count, dtype=np.int64) - count
            merged = np.concatenate([self.keys, keys[~known][order]])
            by_key = np.argsort(merged, kind="stable")
            self.keys = merged[by_key]
            self.first = np.concatenate([self.first, first])[by_key]
            self.count = np.concatenate([self.count, count])[by_key]
            self.ids = np.concatenate([self.ids, flat])
            place = np.searchsorted(self.keys, keys)
        return place[back]


_word_ids: dict[str, WordIds] = {}

_CODES = np.arange(256)
_LETTER = ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122))
_MARK = (_CODES < 128) & ~_LETTER & ~WHITE_SPACE & (_CODES != ord("'"))


def _tokenize(words: WordIds, data: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each followed by ``end_id``, and the bounds of each text's ids.

    The tokenizer never joins characters across white space, nor a plain letter with punctuation
    other than an apostrophe, so the parts between such places are tokenized on their own.
    """
    text = data.tobytes()
    plain = not any(s in text for s in words.special)
    starts, ends, spans = word_spans(data, bounds, WHITE_SPACE)
    if plain and len(data):
        letter, mark = _LETTER[data], _MARK[data]
        cut = np.flatnonzero((letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])) + 1
        cut = cut[~np.isin(cut, bounds)]
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
        spans = np.searchsorted(starts, bounds)
        data = LOWER[data]
    row = words.look_up(data, starts, ends)
    # Every text gets one more entry for its end.
    first = np.insert(words.first[row], spans[1:], len(words.ids))
    count = np.insert(words.count[row].astype(np.int64), spans[1:], 1)
    total = np.concatenate([[0], np.cumsum(count)])
    ids = np.append(words.ids, np.uint32(end_id))
    flat = ids[np.repeat(first - total[:-1], count) + np.arange(total[-1])]
    return flat, total[spans + np.arange(len(spans))]


def cut_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, key: str = "doc_id", end_id: int = END_OF_TEXT
) -> DataFrame:
    """Tokenizes every text, adds ``end_id`` and cuts it into pieces of at most ``capacity`` ids.

    ``tokenizer`` is the path of a tokenizer file, the same on all executors, whose model works
    word by word and drops white space.  One row per piece: key, ``piece``, ``start``, ``length``
    and ``ids``, its token ids; ``part``, the task that cut it, and ``nth``, how many pieces of the
    same length that task had cut before.  A null or empty text is a single piece with the end id.
    Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _word_ids:
            _word_ids[tokenizer] = WordIds(tokenizer)
        words = _word_ids[tokenizer]
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for lo, hi, data, bounds in text_blocks(batch.column(1)):
                ids, ends = _tokenize(words, data, bounds, end_id)
                sizes = np.diff(ends)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(hi - lo), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[row] - start)
                begin = ends[:-1][row] + start
                order = np.argsort(length, kind="stable")
                nth = np.empty_like(length)
                nth[order] = np.arange(len(order)) - np.searchsorted(length[order], length[order])
                nth += seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                # Pieces follow each other without gaps, so each one's begin is the end of the last.
                cuts = pa.array(np.append(begin, len(ids)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(lo + row)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.ListArray.from_arrays(cuts, pa.array(ids.view(np.int32))),
                     pa.array(np.full(len(row), part, np.int32)), pa.array(nth)],
                    [key, "piece", "start", "length", "ids", "part", "nth"],
                )

    source = docs.select(key, "text")
    kind = source.schema[key].dataType.simpleString()
    return source.mapInArrow(cut, f"`{key}` {kind}, piece int, start bigint, length bigint, ids array<int>, part int, nth bigint")


# ---------------------------------------------------------------- placing the pieces


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, effort: int = 5000) -> DataFrame:
    """Gives every piece a ``sequence_id`` and its ``offset`` there; sequences have no gaps.

    ``pieces`` is a written table of ``cut_pieces``.  A full piece is a sequence of its own and stays
    where it is.  The others are numbered by length: ``part`` and ``nth`` number them within a task, and
    the counts of the tasks before make that a number among all, so no task needs to see them together.
    Only counts per length reach Spark's driver.  Rows that share a key are pieces of their own.
    """
    full = pieces.where(F.col("length") == capacity).drop("part", "nth")
    full = full.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    rest = pieces.where(F.col("length") < capacity)
    counts = stored(rest.groupBy("length", "part").count(), "piece-counts")
    totals = counts.groupBy("length").agg(F.sum("count").alias("n")).collect()
    patterns = complete_bins({r["length"]: r["n"] for r in totals}, capacity, effort)
    # Run k places the pieces of one length from some number on, one per sequence, at one offset.
    runs, taken, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for pattern, copies in patterns.items():
        offset = 0
        for length in pattern:
            runs.append((length << 44 | int(taken[length]), sequence - int(taken[length]), offset))
            taken[length] += copies
            offset += length
        sequence += copies
    columns = zip(*sorted(runs)) if runs else ([], [], [])
    shared = pieces.sparkSession.sparkContext.broadcast([np.array(c, np.int64) for c in columns])

    # Only the two numbers that decide a piece's place go to Python, not its ids.
    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        begin, shift, offset = shared.value
        length, number = np.asarray(length), np.asarray(number)
        run = np.searchsorted(begin, length << 44 | number, "right") - 1
        return pa.StructArray.from_arrays([pa.array(number + shift[run]), pa.array(offset[run])], ["sequence_id", "offset"])

    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    numbered = rest.join(counts.select("length", "part", before.alias("before")), ["length", "part"])
    placed = numbered.withColumn("place", place("length", F.col("before") + F.col("nth")))
    names = full.columns[:-2]
    return placed.select(*names, "place.sequence_id", "place.offset").unionAll(full)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, key: str = "doc_id", effort: int = 5000
) -> DataFrame:
    """Tokenizes documents and packs them into as few sequences of ``capacity`` ids as found.

    A sequence is the ``ids`` of the rows that share its ``sequence_id``, joined by ``offset``.
    ``effort`` is the number of fillings that the search for fewer sequences looks at.
    """
    return pack_pieces(stored(cut_pieces(docs, tokenizer, capacity, key), "pieces"), capacity, effort)


def ids_checksum(ids: pa.Array) -> pa.Array:
    """CRC-32 of each row's ids as little-endian 32-bit numbers."""
    flat, ends = np.asarray(ids.values), np.asarray(ids.offsets).tolist()
    return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())


def pack_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packs all documents with the word-level vocabulary in the folder that TOKENIZER_DIR names.

    The table has a checksum in place of each piece's ids.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    pieces = cut_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    checksum = F.arrow_udf(ids_checksum, "bigint")
    return pack_pieces(stored(pieces.withColumn("ids", checksum("ids")).withColumnRenamed("ids", "ids_crc32"), "pieces"))
