"""Language identification by prediction by partial matching.

Per language, a variable-order tree of byte contexts is counted over the training texts and then
frozen.  A text's language is the one whose tree gives it the shortest code: each byte costs its
log probability in the longest context that has seen it, plus the escapes from longer contexts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.byte_contexts import SYMBOLS, ContextTable, count_contexts, learn_table
from panelcast.llm.textblocks import LOWER, text_blocks
from panelcast.session import table_path


def code_lengths(seen: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Bits that each byte costs after each context, a row per context.

    A context that saw the byte n times among N, with K distinct bytes, codes it with n/(N+K);
    otherwise an escape of K/(N+K) leads to the next shorter context, whose bits are ``shorter``.
    """
    total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
    whole = np.log2(np.maximum(total + kinds, 1))
    return np.where(seen > 0, whole - np.log2(np.maximum(seen, 1)), shorter + whole - np.log2(np.maximum(kinds, 1)))


def train_languages(docs: DataFrame) -> ContextTable:
    """Code lengths of every byte context in each non-null ``lang``, over all texts."""
    return learn_table(count_contexts(docs, "text", "lang"), np.log2(SYMBOLS), code_lengths)


def _has_letter(data: np.ndarray) -> bool:
    return any(c.isalpha() for c in data.tobytes().decode("utf-8", "replace"))


def identify_languages(docs: DataFrame, table: ContextTable, key: str = "doc_id") -> DataFrame:
    """One row per input row: key, ``lang_pred`` and ``score``, its share among the languages.

    Texts that are null or have no letter are ``und`` with score 0, and so is every text if no
    language was learned.  Ties go to the first name.  Repeated rows are judged each on their own;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        labels = np.array([*table.names, "und"])
        for batch in batches:
            best, score = [], []
            for _, _, data, bounds in text_blocks(batch.column(1)):
                n = len(bounds) - 1
                plain = np.concatenate([[0], np.cumsum((LOWER[data] >= 97) & (LOWER[data] <= 122))])
                letters = plain[bounds[1:]] > plain[bounds[:-1]]
                for i in np.flatnonzero(~letters & (np.diff(bounds) > 0)):
                    letters[i] = _has_letter(data[bounds[i] : bounds[i + 1]])
                if not table.names:
                    best.append(np.zeros(n, np.int64)), score.append(np.zeros(n))
                    continue
                cost = table.sums(data, bounds)
                least = cost.min(axis=1, keepdims=True)
                share = 1 / np.exp2(np.maximum(least - cost, -1000)).sum(axis=1)
                best.append(np.where(letters, cost.argmin(axis=1), len(labels) - 1))
                score.append(np.where(letters, share, 0.0))
            if best:
                found = pa.array(labels[np.concatenate(best)].tolist(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), found, pa.array(np.concatenate(score))], [key, "lang_pred", "score"]
                )

    source = docs.select(key, "text")
    kind = source.schema[key].dataType.simpleString()
    return source.mapInArrow(identify, f"`{key}` {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicts every document's language; a fifth of the documents is held out of training."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    table = train_languages(docs.where(~held_out))
    return identify_languages(docs, table).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
