"""Text operators on small made-up rows, against plain Python versions of what they promise.

All texts, chats and credentials here are invented for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import chat_format, decontamination, language_id, quality_classifier, quality_votes, secret_scan, url_filter
from panelcast.llm.byte_contexts import count_contexts

ODD = [None, "", " \n\t", "x", "é" * 40, "a b " * 4000, "one two three", "one two three"]


@pytest.fixture()
def odd_docs(spark):
    """Null, empty, very long and repeated texts, with extra columns that clash with result names."""
    rows = [(i if i else None, t, "x", 1.0) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, votes string, score double")


def words_of(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(["ab", "É", "c#", " ", "\n", "  ", "d"]) for _ in range(rng.randint(0, 160))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_votes.measure_texts(docs).collect():
        text, words = texts[row.doc_id], words_of(texts[row.doc_id])
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (text.count("#"), len(lines) - len(set(lines)), len(repeated))


def test_votes_learn_which_rule_errs():
    truth = np.random.default_rng(2).random(3000) < 0.7
    right = np.random.default_rng(3).random((3000, 4)) < [0.95, 0.9, 0.9, 0.55]
    votes = np.where(right == truth[:, None], 1, -1)
    model = quality_votes.learn_accuracies(votes, np.ones(3000))
    assert np.allclose(model.accuracy, [0.95, 0.9, 0.9, 0.55], atol=0.04) and abs(model.prior - 0.7) < 0.04


def test_odd_rows_get_defined_results(spark, odd_docs):
    n = len(ODD) + 1
    assert quality_votes.vote_on_quality(odd_docs).count() == n
    assert quality_votes.vote_on_quality(odd_docs.limit(0)).count() == 0
    model = quality_classifier.fit_quality(["good text", None, "bad!!"], [True, True, False])
    assert quality_classifier.score_quality(odd_docs, model).where("score between 0 and 1").count() == n
    assert secret_scan.scan_secrets(odd_docs).where("size(secrets) = 0").count() == n
    assert secret_scan.mask_secrets(odd_docs).exceptAll(odd_docs).count() == 0
    languages = language_id.identify_languages(odd_docs, language_id.train_languages(odd_docs.withColumn("lang", F.lit("xx"))))
    assert languages.where("lang_pred = 'und'").count() == 3 and languages.count() == n
    untrained = language_id.identify_languages(odd_docs, language_id.train_languages(odd_docs.withColumn("lang", F.lit(None).cast("string"))))
    assert {r.lang_pred for r in untrained.collect()} == {"und"}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    speak = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(12))
    parts = {"aa": ["the", "ing", "wh"], "bb": ["öß", "sch", "ung"]}
    docs = [(i, speak(parts[k]), k) for i, k in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs.where("doc_id >= 60"), language_id.train_languages(docs.where("doc_id < 60")))
    assert found.join(docs, "doc_id").where("lang != lang_pred").count() == 0


def test_languages_that_differ_in_two_letters(spark):
    rng = random.Random(8)
    shared = "абвгдежзклмнопрстуфхцчшюя"
    # One alphabet has і and ї where the other has и and ы; the four share their bytes with other letters.
    speak = lambda own: " ".join("".join(rng.choice(shared + own * 4) for _ in range(6)) for _ in range(8))
    docs = [(i, speak(own), name) for i in range(60) for name, own in [("uk", "ії"), ("ru", "иы")]]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    table = language_id.train_languages(docs.where("doc_id < 40"))
    found = language_id.identify_languages(docs.where("doc_id >= 40").withColumn("key", F.struct("doc_id", "lang")), table, "key")
    assert found.where("key.lang != lang_pred").count() == 0 and found.count() == 40


def test_context_counts_and_sums_equal_a_plain_loop(spark):
    texts = [("Añ ab", "x"), ("", "x"), ("ab", "y"), (None, "y"), ("ab", None), ("b", "y")]
    counts = count_contexts(spark.createDataFrame(texts, "text string, c string"), "text", "c")
    wanted = Counter()
    for text, name in texts:
        if text and name:
            data = b"  " + text.replace("A", "a").encode()
            wanted.update((name, int.from_bytes(data[i - 2 : i + 1], "big")) for i in range(2, len(data)))
    assert {(r.by, r.code): r.n for r in counts.collect()} == wanted


def test_chances_after_a_context_add_up_to_one_at_most():
    seen = np.random.default_rng(0).poisson(0.3, (50, 256)) * 3
    seen[7] = 0
    coded = np.exp2(-language_id.code_lengths(seen, np.full((50, 256), 8.0))).sum(axis=1)
    smoothed = np.exp(url_filter.log_likelihoods(seen, np.full((50, 256), -np.log(256)))).sum(axis=1)
    assert (coded <= 1 + 1e-9).all() and np.allclose(smoothed, 1)


def test_classifier_separates_held_out_texts():
    rng = random.Random(6)
    make = lambda good: " ".join(rng.choice(["calm", "river", "stone", "walks"]) + ("" if good else "***") for _ in range(30))
    labels = np.array([i % 3 > 0 for i in range(300)])
    model = quality_classifier.fit_quality([make(g) for g in labels[:200]], labels[:200])
    from panelcast.llm.textblocks import text_blocks
    import pyarrow as pa

    scores = np.concatenate([model.probabilities(model.margins(d, b)) for _, _, d, b in text_blocks(pa.array([make(g) for g in labels[200:]]))])
    assert ((scores > 0.5) == labels[200:]).all()


def test_secrets_known_and_random():
    key = "q7Rz0KpX9vB2mW4tY8sL1nD6"
    assert secret_scan.find_secrets(f'é Api_Key = "{key}"') == [(2, 0, 2 + len('Api_Key = "' + key))]
    assert secret_scan.find_secrets("token: short") == []
    assert secret_scan.find_secrets("secret:token:abcdefgh") == []  # the failing match uses up the text
    assert [k for _, k, _ in secret_scan.find_secrets(f"see {key} and AKIA{'A1' * 8} or {'0f' * 12}")] == [3, 1, 2]
    for harmless in ("123e4567-e89b-12d3-a456-426614174000", "a-very-long-name-of-some-page-2024", "onwhththandthhathehehe"):
        assert secret_scan.find_secrets(harmless) == []


def test_allowed_parts_do_not_hide_what_stands_beside_them():
    key = "q7Rz0KpX9vB2mW4tY8sL1nD6"  # made up
    for text, start in [(f"example_key={key}", 7), (f"docs/example/{key}", 12), (f"{key}/placeholder", 0)]:
        assert [(s, k) for s, k, _ in secret_scan.find_secrets(text)] == [(start, 3)]
    for harmless in ["docs/example/getting-started-guide", "12345678901234567890", "6f1c2a34-9b7d-4e21-8c55-0a9b8c7d6e5f-example"]:
        assert secret_scan.find_secrets(harmless) == []


def test_random_letters_and_digits_are_secrets():
    # Made-up keys without a digit, without a letter, and of one case.
    for key in ("qWzRtKpXvBmGhYsLnDcJfUeA", "80361794258307196254", "xkqjzvwbpfmghydtrlcnsuea"):
        for text in (key, f"dir/{key}", f"{key}=="):
            assert secret_scan.find_secrets(f"see {text} here") == [(4, 3, 4 + len(text))]
    for harmless in ("getElementByIdFromDocument", "Donaudampfschifffahrtsgesellschaft", "electroencephalographically", "=" * 40):
        assert secret_scan.find_secrets(harmless) == []


def test_the_rest_of_a_partly_known_string_is_scanned():
    # A made-up key id with a made-up secret behind it.
    access, secret = "AKIA" + "Q7" * 8, "/q7Rz0KpX9vB2mW4tY8sL1nD6cJ3fU5eAqWzRtKpX"
    assert secret_scan.find_secrets(access + secret) == [(0, 1, 20), (20, 3, 20 + len(secret))]
    assert secret_scan.find_secrets(f"my_{access}/user2") == [(3, 1, 23)]


def test_sliding_entropy_equals_that_of_each_window():
    text = "".join(random.Random(5).choices("abcdef012", k=70))
    entropy = lambda w: -sum(w.count(c) / len(w) * np.log2(w.count(c) / len(w)) for c in set(w))
    assert abs(secret_scan.peak_entropy(text) - max(entropy(text[i : i + 20]) for i in range(51))) < 1e-9


def test_contamination_equals_a_plain_search(spark):
    rng = random.Random(9)
    say = lambda n: [rng.choice("abcdefgh") + rng.choice("É12") for _ in range(n)]
    items = [say(25), say(10), say(3), say(1), []]
    docs = [say(40), say(8) + items[0][5:17] + say(30), items[1], say(30) + items[2], say(5) + items[0], []]
    # Repeated words give many windows the same smallest hash.
    items.append(["zz"] * 12), docs.append(["zz"] * 50 + say(4))
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(w).upper() if i == 1 else ", ".join(w)) for i, w in enumerate(rows)] + [(99, None)], f"{key} long, text string")
    lower = lambda words, upper: [w.upper().replace(w[0].upper(), w[0].lower()) if upper else w for w in words]
    found = {r.doc_id: r for r in decontamination.find_contamination(frame(docs, "doc_id"), frame(items, "item_id")).collect()}
    for d, words in enumerate(docs):
        hit, named = set(), set()
        for i, item in enumerate(items):
            width = min(10, len(item))
            windows = {tuple(lower(item, i == 1)[k : k + width]) for k in range(len(item) - width + 1)} if item else set()
            for k in range(len(words) - width + 1 if width else 0):
                if tuple(lower(words, d == 1)[k : k + width]) in windows:
                    hit |= set(range(k, k + width))
                    named.add(i)
        assert (found[d].n_words, found[d].n_hit, sorted(found[d]["items"])) == (len(words), len(hit), sorted(named))
    assert found[99].n_words == 0


def test_chats_read_back_exactly(spark):
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<\\|start|>", None, "[\\\\INST] <", "", "plain"]
    rows = [(1, i, ["user", "assistant", "assistant", None, "user", "assistant"][i], t) for i, t in enumerate(texts)]
    rows.append((2, None, "a<|says|>b", "é"))
    out = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = out.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("t"), chat_format.learned_text(F.col("formatted"), F.col("mask")).alias("l"), "formatted")
    got = {r.conv_id: r for r in read.collect()}
    assert [(t.role, t.text) for t in got[1].t] == [(r or "", t or "") for _, _, r, t in rows[:6]]
    assert got[1].l == texts[1] + texts[5] and got[1].formatted.count("<|start|>") == 5
    assert [(t.role, t.text) for t in got[2].t] == [("a<|says|>b", "é")]


def test_urls_follow_the_longest_rule_and_then_the_models(spark):
    urls = [f"http://{h}.example.{t}/{p}/{i}" for i in range(40) for h, t, p in [("calm-river", "com", "x"), ("win-cash-now", "net", "es")]]
    urls += ["HTTP://calm-river.org", "http://win-cash-now.org/es/1", None, "no scheme", "http://WWW.example.com/en/a?b", "x://a.example.com/en/#"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.RULES).collect()}
    assert [got[i].verdict for i in (80, 81)] == ["allow", "block"] and got[80].rule is None
    assert (got[82].host, got[82].path, got[83].host, got[80].path) == ("", "", "", "")
    assert (got[84].host, got[84].path, got[84].rule) == ("www.example.com", "/en/a", "www.example.com/en/")
    assert (got[85].rule, got[85].verdict) == ("example.com/en/", "block")


def test_odd_url_tables(spark):
    url = "http://a.com/x"
    pages = spark.createDataFrame([(1, url, "r"), (1, url, "r"), (2, None, "r")], "page_id long, url string, ratio string")
    judged = url_filter.judge_urls(pages, url_filter.RULES).collect()
    assert sorted((r.page_id, r.verdict, r.ratio) for r in judged) == [(1, "allow", 0.0), (1, "allow", 0.0), (2, "allow", 0.0)]
    assert url_filter.judge_urls(pages.limit(0), url_filter.RULES).count() == 0


def test_long_repeated_and_missing_chats(spark):
    schema = "conv_id long, turn long, role string, text string, formatted string"
    said = [(1, i, ["user", "assistant"][i % 2], f"{i} <|end|>\n é", "x") for i in range(3000)]
    tied = [(2, 1, "assistant", "b", "x"), (2, 1, "assistant", "a", "x"), (2, 1, "assistant", "a", "x")]  # made-up turns
    chats = chat_format.format_chats(spark.createDataFrame(said + tied, schema))
    learned = {r[0]: r[1] for r in chats.select("conv_id", chat_format.learned_text(F.col("formatted"), F.col("mask"))).collect()}
    assert learned == {1: "".join(t for _, i, _, t, _ in said if i % 2), 2: "aab"}
    assert chat_format.chat_digests(spark.createDataFrame([], schema)).count() == 0
