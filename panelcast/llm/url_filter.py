"""URL filter: host and path rules first, a character language-model ratio for the rest.

URLs that a rule allows or blocks train two smoothed variable-order Markov models of characters.
Any other URL is judged by the difference of its log-likelihoods under the two models, divided by
its length, against a threshold calibrated on ruled URLs that were kept out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.byte_contexts import SYMBOLS, ContextTable, count_contexts, learn_table
from panelcast.llm.textblocks import text_blocks
from panelcast.session import stored, table_path


@dataclass(frozen=True)
class UrlRule:
    """Covers ``host`` and its subdomains where the path starts with the rule's path."""

    action: str
    pattern: str

    def covers(self, host: Column, path: Column) -> Column:
        own_host, slash, rest = self.pattern.partition("/")
        return ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + rest)


def url_host(url: Column) -> Column:
    """Lower-case host after the first ``://``; empty for null or a URL without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path from the slash after the host up to a query, a fragment or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """The longest covering rule as a struct of its pattern and action, or null."""
    ordered = sorted(rules, key=lambda r: -len(r.pattern))
    fits = [
        F.when(r.covers(host, path), F.struct(F.lit(r.pattern).alias("pattern"), F.lit(r.action).alias("action")))
        for r in ordered
    ]
    return F.coalesce(*fits)


def log_likelihoods(seen: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Log probability of every byte after every context, a row per context.

    Witten-Bell smoothing blends a context's counts with the next shorter context, whose log
    probabilities are ``shorter``: the more distinct bytes followed it, the more the shorter one weighs.
    """
    total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
    blended = (seen + kinds * np.exp(shorter)) / np.maximum(total + kinds, 1)
    return np.where(total > 0, np.log(np.where(total > 0, blended, 1.0)), shorter)


def likelihood_ratio(urls: DataFrame, table: ContextTable, key: str) -> DataFrame:
    """Adds ``ratio``: mean over a URL's bytes of log P(allowed) - log P(blocked); 0 if empty.

    It is 0 for all URLs if ``table`` does not know both sides.
    """
    shared = urls.sparkSession.sparkContext.broadcast(table)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = shared.value.names
        for batch in batches:
            ratios = []
            for _, _, data, bounds in text_blocks(batch.column(1)):
                sums = shared.value.sums(data, bounds)
                gap = sums[:, sides.index("allow")] - sums[:, sides.index("block")] if len(sides) == 2 else np.zeros(len(sums))
                ratios.append(gap / np.maximum(np.diff(bounds), 1))
            if ratios:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(ratios))], [key, "ratio"])

    source = urls.select(key, "url")
    return source.mapInArrow(score, f"`{key}` {source.schema[key].dataType.simpleString()}, ratio double")


def calibrate(scored: DataFrame, steps: int = 2000, reach: float = 5.0) -> float:
    """Threshold that best separates allowed from blocked ``ratio``s, both sides weighing the same.

    Works on a histogram of ``steps`` bins.  Zero if a side has no URL.
    """
    place = F.floor((F.greatest(F.least("ratio", F.lit(reach)), F.lit(-reach)) + reach) * steps / (2 * reach))
    counts = np.zeros((2, steps + 1))
    for row in scored.groupBy("allowed", place.alias("place")).count().collect():
        counts[int(row["allowed"]), int(row["place"])] = row["count"]
    if not counts.sum(axis=1).all():
        return 0.0
    share = np.cumsum(counts, axis=1) / counts.sum(axis=1, keepdims=True)
    gain = np.concatenate([[0.0], share[0] - share[1]])
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float((best[0] + best[-1]) / 2 * 2 * reach / steps - reach)


def judge_urls(pages: DataFrame, rules: list[UrlRule], key: str = "page_id") -> DataFrame:
    """One row per input row: key, ``host``, ``path``, ``rule``, ``verdict`` and ``ratio``.

    A null URL has an empty host and path, no rule and ratio 0.  Repeated rows are judged each on
    their own; other columns are ignored.  If no rule allows, or none blocks, any URL in the table,
    there is nothing to compare and URLs without a rule are allowed.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parsed = pages.select(key, "url").withColumns({"host": host, "path": path})
    ruled = stored(parsed.withColumn("fit", longest_rule(rules, F.col("host"), F.col("path"))), "ruled-urls")
    labelled = ruled.where("fit is not null").select("url", F.col("fit.action").alias("action"))
    kept_out = F.pmod(F.xxhash64("url"), F.lit(8)) == 0
    table = learn_table(count_contexts(labelled.where(~kept_out), "url", "action"), -np.log(SYMBOLS), log_likelihoods)
    threshold = 0.0
    if len(table.names) == 2:
        known = labelled.where(kept_out).select("url", (F.col("action") == "allow").alias("allowed"))
        threshold = calibrate(likelihood_ratio(known, table, "allowed"))
    source = ruled.select(F.struct(key, "host", "path", "fit").alias("row"), "url")
    verdict = F.coalesce(F.col("row.fit.action"), F.when(F.col("ratio") >= threshold, "allow").otherwise("block"))
    return likelihood_ratio(source, table, "row").select(
        f"row.{key}", "row.host", "row.path", F.col("row.fit.pattern").alias("rule"), verdict.alias("verdict"), "ratio"
    )


RULES = [
    UrlRule("allow", "com/"),
    UrlRule("block", "example.com/en/"),
    UrlRule("allow", "www.example.com/en/"),
    UrlRule("block", "net/es/"),
    UrlRule("block", "net/fr/"),
]


def filter_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allows or blocks every crawled page by its URL."""
    return judge_urls(spark.read.parquet(table_path(sf_dir, "pages")), RULES)
