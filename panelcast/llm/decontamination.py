"""Benchmark decontamination by winnowing.

A test item and a document that share ten words in a row also share the smallest five-word hash of
that window.  Both sides therefore keep one hash per window, once for neighbouring windows with the same
smallest hash; the hashes are joined, and the windows behind each shared hash are compared in full.
Every shared span of ten words is found.  All steps are Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import stored, table_path

WINDOW = 10
GRAM = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: Column) -> Column:
    """Hashes of the words of ``text``: runs of letters, digits and non-ASCII characters.

    Only A-Z are lower-cased.  Null has no words.
    """
    plain = F.octet_length(text) == F.length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    words = F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def _winnow(texts: DataFrame, width: int, gram: int) -> DataFrame:
    """Marks of all windows of ``width`` words, with the words of the windows each row stands for.

    A mark is the smallest ``gram``-word hash in a window.  Neighbouring windows with the same mark
    share a row.  A row is begun at least every ``width - gram + 1`` windows, so its ``span`` has a
    known length.  The first row of a text is always there, also if the text has no window.
    """
    together = width - gram + 1
    at, n_words = F.col("at"), F.size("words")
    hashes = F.transform(
        F.sequence(F.lit(0), n_words - gram), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(gram)))
    )
    hashed = texts.withColumn("hashes", F.when(n_words >= width, hashes))
    placed = hashed.select("*", F.posexplode_outer("words").alias("at", "word")).drop("word")
    mark = lambda place: F.array_min(F.slice("hashes", place + 1, together))
    begins = (at % together == 0) | (mark(at) != mark(F.greatest(at, F.lit(1)) - 1))
    kept = placed.where(at.isNull() | (at == 0) | ((at <= n_words - width) & begins))
    return kept.select(
        *(c for c in texts.columns if c != "words"),
        "at",
        n_words.alias("n_words"),
        F.when(at <= n_words - width, mark(at)).alias("mark"),
        F.when(at <= n_words - width, F.slice("words", at + 1, width + together - 1)).alias("span"),
    )


def _windows(width: int) -> Column:
    """The windows within a row's ``span``, each with its place in the text and its words."""
    return F.transform(
        F.sequence(F.lit(0), F.size("span") - width),
        lambda i: F.struct(
            (F.col("at") + i).alias("place"), F.lit(width).alias("width"), F.slice("span", i + 1, width).alias("words")
        ),
    )


def _covered(hits: Column) -> Column:
    """Number of words in the union of ``hits``, which are sorted structs of place and width."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(
        hits,
        start,
        lambda a, h: F.struct(
            F.greatest(a["end"], h["place"] + h["width"]).alias("end"),
            (a["n"] + F.greatest(h["place"] + h["width"] - F.greatest(a["end"], h["place"]), F.lit(0))).alias("n"),
        ),
        lambda a: a["n"],
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", window: int = WINDOW, gram: int = GRAM
) -> DataFrame:
    """Overlaps of documents with test items of ``window`` words or more in a row.

    One row per document: key, ``n_words``, ``n_hit`` (words inside any shared window), ``hits``
    (place and width of each shared window, in words) and ``items`` (ids of the items found).  An
    item shorter than a window counts where all its words occur in a row; items without words or
    id are left out.  Null or empty documents have no words.  Exact repeats of a row give one row;
    other columns are ignored.
    """
    tested = items.where("item_id is not null").select("item_id", word_hashes(F.col("text")).alias("words"))
    tested = stored(tested.where(F.size("words") > 0), "test-items")
    widths = [r[0] for r in tested.select(F.least(F.size("words"), F.lit(window))).distinct().collect()]
    row = F.struct(F.col(key).alias("key"), F.xxhash64("text").alias("text"))
    texts = docs.select(row.alias("row"), word_hashes(F.col("text")).alias("words"))
    found = []
    for width in widths or [window]:
        grams = gram if width == window else width
        whole = tested.where(F.size("words") >= window if width == window else F.size("words") == width)
        rows = stored(_winnow(whole, width, grams).where("mark is not null"), "test-rows")
        parts = rows.select("item_id", F.explode(_windows(width)).alias("part"))
        known = parts.groupBy(F.col("part.words").alias("shared")).agg(F.collect_set("item_id").alias("found"))
        marks = stored(rows.select("mark").distinct().withColumn("known", F.lit(True)), "test-marks")
        # Texts without a window get a mark of their own, so that they do not meet in one partition.
        spread = _winnow(texts, width, grams).withColumn("mark", F.coalesce("mark", F.xxhash64("row")))
        likely = spread.join(marks, "mark", "left").where("known or at is null or at = 0")
        windows = likely.select("row", "n_words", F.explode_outer(F.when(F.col("known"), _windows(width))).alias("part"))
        windows = windows.withColumn("shared", F.coalesce("part.words", F.array("row.text")))
        found.append(windows.join(stored(known, "test-windows"), "shared", "left"))
    matched = reduce(DataFrame.unionByName, found)
    hit = F.when(F.col("found").isNotNull() & F.col("part").isNotNull(), F.struct("part.place", "part.width"))
    grouped = matched.groupBy("row").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set(hit)).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set(F.when(hit.isNotNull(), F.col("found"))))).alias("items"),
    )
    return grouped.select(F.col("row.key").alias(key), "n_words", _covered(F.col("hits")).alias("n_hit"), "hits", "items")


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = find_contamination(
        spark.read.parquet(table_path(sf_dir, "documents")), spark.read.parquet(table_path(sf_dir, "benchmark"))
    )
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
