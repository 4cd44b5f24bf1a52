"""Quality classifier: naive Bayes support vectors over n-gram indicators.

Each text becomes the set of its byte trigrams and of its patterns of repeated words.  Every
indicator is scaled by the log ratio of its smoothed frequency in good and in poor texts, and a
linear hinge-loss model over the scaled indicators is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.textblocks import WHITE_SPACE, span_hashes, text_blocks, windows, word_spans
from panelcast.session import stored, table_path

BITS = 18
FEATURES = 1 << BITS
ECHO_WORDS = 4


def indicators(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct indicators of every text, as text numbers and features, sorted by text.

    An indicator is a hashed trigram of bytes, or which of four words in a row repeat the one before.
    """
    first, text = windows(bounds, 3)
    wide = data.astype(np.uint32)
    grams = wide[first] | wide[first + 1] << np.uint32(8) | wide[first + 2] << np.uint32(16)
    keys = [text.astype(np.uint32) << np.uint32(BITS) | grams * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)]
    starts, ends, words = word_spans(data, bounds, WHITE_SPACE)
    hashes = span_hashes(data, starts, ends)
    first, text = windows(words, ECHO_WORDS)
    echo = np.zeros(len(first), np.uint32)
    for k in range(1, ECHO_WORDS):
        echo = echo << np.uint32(1) | (hashes[first + k] == hashes[first + k - 1])
    keys.append(text.astype(np.uint32) << np.uint32(BITS) | echo)
    found = np.sort(np.concatenate(keys))
    found = found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found
    return found >> np.uint32(BITS), found & np.uint32(FEATURES - 1)


@dataclass(frozen=True)
class QualityModel:
    """Weight of every indicator, and the logistic curve that turns a margin into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sum of weights over each text's indicators, divided by the root of their number."""
        text, feature = indicators(data, bounds)
        n = len(bounds) - 1
        total = np.bincount(text, self.weights[feature], minlength=n)
        return total / np.sqrt(np.maximum(np.bincount(text, minlength=n), 1))

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -40, 40)))


def _descend(rows: list[np.ndarray], sides: np.ndarray, ratio: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Dual coordinate descent for the L1 hinge loss; returns a weight per unscaled indicator."""
    weights, dual = np.zeros(FEATURES), np.zeros(len(rows))
    scaled = [ratio[r] / np.sqrt(max(len(r), 1)) for r in rows]
    norms = [float(x @ x) for x in scaled]
    order = np.random.default_rng(5)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            if norms[i] == 0:
                continue
            slack = sides[i] * (weights[rows[i]] @ scaled[i]) - 1
            moved = min(max(dual[i] - slack / norms[i], 0.0), cost)
            if moved != dual[i]:
                weights[rows[i]] += (moved - dual[i]) * sides[i] * scaled[i]
                dual[i] = moved
    return weights * ratio


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(good | margin) by Newton steps on softened labels with a small ridge."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, w = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w)
        w = w - np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def fit_quality(texts: list[str | None], good: np.ndarray, cost: float = 1.0, rounds: int = 12) -> QualityModel:
    """Fits on the given texts; every fifth is kept out of the margins' fit and calibrates them.

    With only one class, or none, every text gets the same score: the smoothed share of good texts.
    """
    good = np.asarray(good, bool)
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(FEATURES), 0.0, float(np.log(share / (1 - share))))
    rows: list[np.ndarray] = []
    for lo, hi, data, bounds in text_blocks(pa.array(texts, pa.string())):
        text, feature = indicators(data, bounds)
        rows += np.split(feature, np.searchsorted(text, np.arange(1, hi - lo)))
    apart = np.arange(len(rows)) % 5 == 4
    if len({*good[apart]}) < 2 or len({*good[~apart]}) < 2:
        apart[:] = False
    fitted = np.flatnonzero(~apart)
    counts = np.ones((2, FEATURES))
    for i in fitted:
        counts[int(good[i]), rows[i]] += 1
    totals = np.array([(~good[fitted]).sum(), good[fitted].sum()]) + 2
    ratio = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])
    weights = _descend([rows[i] for i in fitted], np.where(good[fitted], 1, -1), ratio, cost, rounds)
    held = np.flatnonzero(apart) if apart.any() else fitted
    margins = np.array([weights[rows[i]].sum() / np.sqrt(max(len(rows[i]), 1)) for i in held])
    return QualityModel(weights, *_logistic(margins, good[held]))


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", max_rows: int = 8000) -> QualityModel:
    """Fits on at most ``max_rows`` labelled texts, chosen by a hash of their key.

    ``labels`` has ``key`` and ``quality`` (1 good, 0 poor); null labels and texts are left out.
    """
    chosen = labels.where("quality is not null").select(key, "quality").orderBy(F.xxhash64(key), key).limit(max_rows)
    rows = docs.select(key, "text").where("text is not null").join(stored(chosen, "quality-sample"), key)
    rows = sorted(rows.select(F.xxhash64(key, "text").alias("place"), "text", "quality").collect())
    return fit_quality([r["text"] for r in rows], np.array([r["quality"] == 1 for r in rows], bool))


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """One row per input row: key and ``score``, the probability of good quality.

    Null and empty texts have no indicators and get the score of a zero margin.  Repeated rows are
    scored each on their own; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = [shared.value.margins(data, bounds) for _, _, data, bounds in text_blocks(batch.column(1))]
            if margins:
                scores = shared.value.probabilities(np.concatenate(margins))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], [key, "score"])

    source = docs.select(key, "text")
    return source.mapInArrow(score, f"`{key}` {source.schema[key].dataType.simpleString()}, score double")


# Score from which a text counts as good.
THRESHOLD = 0.7


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``threshold`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = [shared.value.margins(data, bounds) for _, _, data, bounds in text_blocks(batch.column(place))]
            if margins:
                yield batch.filter(pa.array(shared.value.probabilities(np.concatenate(margins)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that may be learned from: those of a quarter of the documents are held out."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)


def classify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document and says whether its label was held out of training."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_quality(docs, training_labels(spark.read.parquet(table_path(sf_dir, "labels"))))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
