"""Quality rules as weak supervision.

Each rule looks at one measure of a text and votes good, bad or abstains.  Expectation
maximisation learns how often each rule is right from the votes alone, and the posterior
probability of good quality, not a veto of any single rule, decides whether a text stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.textblocks import (
    WHITE_SPACE, mix, per_text, span_hashes, text_blocks, window_hashes, windows, word_spans,
)
from panelcast.session import stored, table_path

REPEAT_WINDOW = 8

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_letters", "n_marks", "n_echoes", "n_plain",
]

_CODES = np.arange(256)
_SYMBOL = np.isin(_CODES, list(b"#*$%&|<>"))
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_MARK = np.isin(_CODES, list(b"!?"))


@dataclass(frozen=True)
class Rule:
    """Votes on the share of ``part`` in ``whole``: bad beyond ``bad``, good beyond ``good``, else abstains.

    ``good`` lies on the other side of ``bad``; without it the rule only ever votes bad.  A rule that
    looks for one fault says nothing about texts free of that fault, so it abstains on them.
    """

    name: str
    part: str
    whole: str
    bad: float
    good: float | None = None

    def vote(self) -> Column:
        share = F.col(self.part) / F.greatest(F.col(self.whole), F.lit(1))
        if self.good is None:
            return F.when(share > self.bad, -1).otherwise(0).cast("tinyint")
        return F.when(share >= self.good, 1).when(share < self.bad, -1).otherwise(0).cast("tinyint")


RULES = (
    Rule("plain words", "n_plain", "n_words", bad=0.7, good=0.85),
    Rule("symbols", "n_symbols", "n_words", bad=0.3),
    Rule("capitals", "n_upper", "n_letters", bad=0.4),
    Rule("exclamations", "n_marks", "n_words", bad=0.4),
    Rule("word said again", "n_echoes", "n_words", bad=0.2),
    Rule("repeated passages", "n_repeat_words", "n_words", bad=0.3),
    Rule("repeated lines", "n_dup_lines", "n_lines", bad=0.5),
)


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice) == 0:
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _measure(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    starts, ends, words = word_spans(data, bounds, WHITE_SPACE)
    n_words = np.diff(words)
    text_salt = mix(np.arange(1, len(bounds), dtype=np.uint64))
    opens_char = (data & 0xC0) != 0x80
    hashes = span_hashes(data, starts, ends)

    first, text = windows(words, REPEAT_WINDOW)
    again = first[_repeats(window_hashes(hashes, first, REPEAT_WINDOW) ^ text_salt[text])]
    cover = np.zeros(len(starts) + REPEAT_WINDOW + 1, np.int32)
    cover[again] += 1
    cover[again + REPEAT_WINDOW] -= 1
    repeated = np.cumsum(cover)[: len(starts)] > 0

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([breaks, bounds[1:]]))
    line_text = np.repeat(np.arange(len(bounds) - 1), per_text(data == 10, bounds) + 1)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_text = line_starts[with_word], line_ends[with_word], line_text[with_word]
    _, kept = np.unique(span_hashes(data, line_starts, line_ends) ^ text_salt[line_text], return_index=True)
    n_lines = np.bincount(line_text, minlength=len(bounds) - 1)
    distinct = np.bincount(line_text[kept], minlength=len(bounds) - 1)

    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    in_word = letters[ends] - letters[starts]
    pair, _ = windows(words, 2)
    echo = np.zeros(len(starts), bool)
    echo[pair + 1] = hashes[pair + 1] == hashes[pair]
    return [
        n_words, per_text(opens_char & ~WHITE_SPACE[data], bounds), per_text(_SYMBOL[data], bounds),
        n_lines - distinct, per_text(repeated, words), n_lines, per_text(_UPPER[data], bounds),
        per_text(_LETTER[data] & opens_char, bounds), per_text(_MARK[data], bounds), per_text(echo, words),
        per_text((in_word > 0) & (ends - starts - in_word <= 1), words),
    ]


def measure_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts the measures that the rules read, one row per input row.

    A null or empty text has zero of everything.  Repeated rows are measured each on their own;
    columns other than ``key`` and ``text`` are ignored, whatever their names.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [_measure(data, bounds) for _, _, data, bounds in text_blocks(batch.column(1))]
            if blocks:
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*blocks)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [key, *MEASURES])

    source = docs.select(key, text)
    kind = source.schema[key].dataType.simpleString()
    return source.mapInArrow(measure, f"`{key}` {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES))


@dataclass(frozen=True)
class VoteModel:
    """Share of good texts, and each rule's chance to be right when it votes."""

    prior: float
    accuracy: list[float]


def learn_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> VoteModel:
    """Expectation maximisation over distinct vote patterns and how often each occurs.

    ``votes`` has a row per pattern with entries 1, -1 or 0 (abstain).  Pseudo-counts that favour
    a rule being right keep the two classes from changing places and cover rules that never vote.
    """
    good, bad = (votes == 1).astype(float), (votes == -1).astype(float)
    prior, accuracy = 0.8, np.full(votes.shape[1], 0.9)
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + (good - bad) @ np.log(accuracy / (1 - accuracy))
        q = counts / (1 + np.exp(-odds))
        accuracy = (q @ good + (counts - q) @ bad + 9) / (counts @ (good + bad) + 10)
        prior = (q.sum() + 8) / (counts.sum() + 10)
    return VoteModel(float(prior), accuracy.tolist())


def quality_posterior(model: VoteModel, votes: list[Column]) -> Column:
    """Probability of good quality given the votes; a text on which all abstain gets the prior."""
    odds = F.lit(float(np.log(model.prior / (1 - model.prior))))
    for vote, accuracy in zip(votes, model.accuracy):
        odds = odds + vote * float(np.log(accuracy / (1 - accuracy)))
    return 1 / (1 + F.exp(-odds))


def vote_on_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """Measures of every text with the rules' ``votes``, the posterior ``quality`` and ``good``.

    Only the distinct vote patterns, at most 3 to the number of rules, reach Spark's driver.
    An empty table gives an empty result.
    """
    measured = stored(measure_texts(docs), "text-measures")
    votes = [r.vote() for r in rules]
    patterns = measured.groupBy(F.array(*votes).alias("votes")).count().collect()
    model = learn_accuracies(
        np.array([r["votes"] for r in patterns], dtype=int).reshape(len(patterns), len(rules)),
        np.array([r["count"] for r in patterns], dtype=float),
    )
    scored = measured.withColumn("votes", F.array(*votes)).withColumn("quality", quality_posterior(model, votes))
    return scored.withColumn("good", F.col("quality") >= threshold)


def quality_votes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judges every document: too short or repetitive ones fail outright, the votes decide the rest."""
    judged = vote_on_quality(spark.read.parquet(table_path(sf_dir, "documents")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "quality",
    )
