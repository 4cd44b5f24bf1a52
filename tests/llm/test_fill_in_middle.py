"""Fill-in-middle outputs against a plain Python version, and their exact way back, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from panelcast.llm.fill_in_middle import fill_in_middle, restored_text


def _plain_version(key: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_a_plain_version_and_lead_back(spark):
    rng = random.Random(3)
    pieces = ["ab", "É", "x", " ", "\n", "<", "P>", "S", "日本", "🙂", ">", "<M", "\x00", "longword"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", "", "<P>", "a<S>", "<", "S>", "<M>b", "word " * 60_000, "é" * 5000, "x", "x"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(5, texts[6], "same key"), (None, "no key", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    found = fill_in_middle(docs).withColumn("back", restored_text("output", "form")).collect()
    texts_of = {}
    for r in found:
        texts_of.setdefault(r.doc_id, []).append(r.back)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _plain_version(r.doc_id, r.back)
    assert {k: sorted(v) for k, v in texts_of.items()} == {
        k: sorted(t or "" for i, t, _ in rows if i == k) for k in {i for i, _, _ in rows}
    }
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_empty_table_and_rates(spark):
    docs = spark.createDataFrame([(i, "a b c d e") for i in range(300)], "doc_id long, text string")
    empty = fill_in_middle(docs.limit(0))
    assert empty.withColumn("back", restored_text("output", "form")).count() == 0
    assert fill_in_middle(docs, rate=0).where("form != 'plain'").count() == 0
    assert fill_in_middle(docs, rate=100, suffix_rate=100).where("form != 'spm'").count() == 0
    other = fill_in_middle(docs, seed=2).select("doc_id", F.col("output").alias("other"))
    assert fill_in_middle(docs).join(other, "doc_id").where("output != other").count() > 200
