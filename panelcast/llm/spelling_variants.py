"""Groups spelling variants: words one letter apart, each led to its much more frequent form.

The vocabulary is a minimised finite-state acceptor.  Composed with a transducer that makes exactly
one edit, and with the acceptor again, it accepts the pairs of words that are one edit apart.  The
edit is taken at the first place where the two words differ, so each pair has one path.

A vocabulary too large for one task is divided by the acceptor's initial state, the one reached after
a word's first letters.  Words that differ only later stay together there.  Pairs that differ within
those first letters have the rest in common, so they meet in small groups of their own.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import stored

# Runs of Latin letters in UTF-8 (the second part are the characters from U+00C0 to U+00FF).
WORD = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 300_000
# Words of one acceptor, at most; and the letters by which a larger one is divided.
ACCEPTOR_WORDS = 20_000
STEP = 3


# ---------------------------------------------------------------- finite-state composition


class Acceptor:
    """The smallest acyclic automaton of a sorted list of distinct words; ``start`` is its first state."""

    def __init__(self, words: list[str]):
        # States are equal if they end a word alike and have equal arcs, so each is kept once.
        numbers: dict[tuple[bool, tuple[tuple[str, int], ...]], int] = {}
        # The states along the last word; they may still get arcs.
        last, final, arcs = "", [False], [{}]

        def close(letters: int) -> None:
            while len(arcs) > letters + 1:
                state = numbers.setdefault((final.pop(), tuple(arcs.pop().items())), len(numbers))
                arcs[-1][last[len(arcs) - 1]] = state

        for word in words:
            same = len(os.path.commonprefix((last, word)))
            close(same)
            final += [False] * (len(word) - same)
            arcs += [{} for _ in word[same:]]
            last, final[-1] = word, True
        close(0)
        self.start = numbers.setdefault((final[0], tuple(arcs[0].items())), len(numbers))
        self.final = [final for final, _ in numbers]
        self.arcs = [dict(arcs) for _, arcs in numbers]

    def common(self, a: int, b: int) -> list[str]:
        """The strings that lead to a word's end from both states."""
        found, open_pairs = [], [(a, b, "")]
        while open_pairs:
            a, b, text = open_pairs.pop()
            if self.final[a] and self.final[b]:
                found.append(text)
            others = self.arcs[b]
            open_pairs += [(state, others[x], text + x) for x, state in self.arcs[a].items() if x in others]
        return found

    def edits(self, state: int) -> list[tuple[str, str]]:
        """Pairs of endings from ``state`` whose first letters differ and that one edit makes equal."""
        found, arcs = [], list(self.arcs[state].items())
        for k, (x, after_x) in enumerate(arcs):
            found += [(x + rest, y + rest) for y, after_y in arcs[k + 1 :] for rest in self.common(after_x, after_y)]
            found += [(rest, x + rest) for rest in self.common(state, after_x) if rest[:1] != x]
        return found


def one_edit_pairs(words: list[str], within: int | None = None) -> Iterator[tuple[str, str]]:
    """All pairs of ``words`` that one inserted, deleted or replaced letter makes equal, each once.

    With ``within``, only pairs whose first difference is among so many letters, and replaced letters
    only in words that are no longer than that.
    """
    acceptor = Acceptor(sorted(words))
    edits: dict[int, list[tuple[str, str]]] = {}
    paths = [(acceptor.start, "")]
    while paths:
        state, text = paths.pop()
        if state not in edits:
            edits[state] = acceptor.edits(state)
        for a, b in edits[state]:
            if within is None or len(a) != len(b) or len(text) + len(a) <= within:
                yield text + a, text + b
        if within is None or len(text) + 1 < within:
            paths += [(after, text + x) for x, after in acceptor.arcs[state].items()]


# ---------------------------------------------------------------- words of a corpus


def count_words(docs: DataFrame, min_letters: int = 6) -> DataFrame:
    """How often each word of ``min_letters`` or more stands in the texts: ``word`` and ``n``.

    A word is a run of letters from A to Z and from U+00C0 to U+00FF, with A to Z in lower case.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [(text, n) for word, n in counts.items() if len(text := word.decode()) >= min_letters]
            counts.clear()
            return _table(words, ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(WORD.findall((text.as_py() or "").encode().translate(LOWER)))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    found = docs.select("text").mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Rows of words and counts in turn as a record batch."""
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, (pa.string(), pa.int64())[k % 2]) for k, c in enumerate(columns)], names)


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs within every group of words that share a head and a tail."""
    names = ["a", "n_a", "b", "n_b"]
    for batch in batches:
        heads, tails, withins = (batch.column(k).to_pylist() for k in range(3))
        members, found = batch.column(3), []
        middles, counts = (members.values.field(k).to_pylist() for k in range(2))
        ends = members.offsets.to_pylist()
        for head, tail, within, lo, hi in zip(heads, tails, withins, ends, ends[1:]):
            n = dict(zip(middles[lo:hi], counts[lo:hi]))
            found += [(head + a + tail, n[a], head + b + tail, n[b]) for a, b in one_edit_pairs(list(n), within)]
            if len(found) > 50_000:
                yield _table(found, names)
                found = []
        yield _table(found, names)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, each once: ``a``, ``n_a``, ``b`` and ``n_b``.

    ``words`` has distinct words and their counts ``n``, and should be a written table.  Words stay in
    one acceptor if at most ACCEPTOR_WORDS share the letters read so far.  Where more do, pairs that
    differ within the next STEP letters are found among words with the same rest, and the others after
    those letters.
    """
    depth, left, parts = 0, words, []

    def part(rows: DataFrame, tail: Column, within: int | None) -> DataFrame:
        middle = F.expr(f"substring(word, {depth + 1}, length(word) - {depth} - length(tail))")
        rows = rows.withColumns({"tail": tail, "within": F.lit(within).cast("int")})
        return rows.select("head", "tail", "within", F.struct(middle.alias("middle"), "n").alias("member"))

    while True:
        left = left.withColumn("head", F.substring("word", 1, depth))
        large = stored(left.groupBy("head").count().where(F.col("count") > ACCEPTOR_WORDS).select("head"), "large-heads")
        parts.append(part(left.join(large, "head", "left_anti"), F.lit(""), None))
        if large.isEmpty():
            break
        left = left.join(large, "head", "left_semi")
        # The longer word of a pair has one letter more before the rest.
        tails = F.array_distinct(F.array(*(F.expr(f"substring(word, {depth + STEP + k})") for k in (1, 2))))
        parts.append(part(left.withColumn("tail", F.explode(tails)), F.col("tail"), STEP))
        depth += STEP
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionAll(more)
    groups = rows.groupBy("head", "tail", "within").agg(F.collect_list("member").alias("members"))
    return groups.where(F.size("members") > 1).mapInArrow(_compose, "a string, n_a bigint, b string, n_b bigint")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follows ``form`` from word to word: ``word`` and ``root``, the last one, for every word with a form.

    Every round doubles the steps taken.  Forms must not lead in a circle.
    """
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(found.join(further, "root", "left"), "forms")
        found = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next IS NOT NULL").isEmpty():
            return found


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The frequent words of all texts, each with the more frequent spelling that it may stand for.

    One row per ``word`` of at least ``min_letters`` letters that occurs ``min_count`` times: ``form``,
    its most frequent near word (of equals the first in code-point order) if that occurs at least
    ``ratio`` times as often, else null; ``root``, the last word that forms lead to; ``n``; ``n_near``,
    how many words are near, one edit apart; and ``form_n``.  Null texts have no words.  Repeated
    rows count each time.  Columns other than ``text`` are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    words = stored(count_words(docs, min_letters).where(F.col("n") >= min_count), "words")
    pairs = near_words(words)
    sides = F.array(*(
        F.struct(F.col(one).alias("word"), (-F.col(f"n_{other}")).alias("minus_n"), F.col(other).alias("near"))
        for one, other in ("ab", "ba")
    ))
    nearest = pairs.select(F.inline(sides)).groupBy("word").agg(
        F.count("near").alias("n_near"), F.min(F.struct("minus_n", "near")).alias("best")
    )
    is_form = -F.col("best.minus_n") >= ratio * F.col("n")
    linked = stored(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.minus_n")).alias("form_n"),
    ), "near-words")
    roots = last_forms(linked.where("form IS NOT NULL"))
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
