"""Secret scan: known key formats plus high-entropy strings.

Besides passwords and keys in known notations, long strings without spaces are scanned with a
sliding window.  The window's Shannon entropy follows from character counts that each step
changes by one in and one out.  A string whose peak reaches the limit of its character class is
a secret unless the allow-list explains it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import table_path

KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")


@dataclass(frozen=True)
class EntropyClass:
    """Strings made of ``characters`` are secrets from ``bits`` per character in a window."""

    name: str
    characters: re.Pattern
    bits: float


WINDOW = 20
CLASSES = (
    EntropyClass("digits", re.compile(r"[0-9_=-]+"), 3.0),
    EntropyClass("hexadecimal", re.compile(r"[0-9a-fA-F]+"), 3.0),
    # Long words of one case come close to random letters, so their limit is higher.
    EntropyClass("letters of one case", re.compile(r"[a-z_=-]+|[A-Z_=-]+"), 3.8),
    EntropyClass("letters", re.compile(r"[A-Za-z_=-]+"), 3.6),
    EntropyClass("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.6),
)

# Parts that look random but are public by nature: UUIDs and placeholders.  What stands around them is judged.
ALLOWED = re.compile(
    r"(?<![0-9a-f])[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}(?![0-9a-f])"
    r"|examples?|placeholders?|x{6,}|0{8,}|(?:0?1234567(?:89?)?0?)+|abcdefg(?:hijklmnop(?:qrstuvwxyz)?)?",
    re.IGNORECASE,
)

# Names made of several words mix many letters, so only their single words are judged.
_PATH = re.compile(r"[/_=-]*(?:(?:[A-Za-z]+|[0-9]{1,4})[/_=-]+)+(?:[A-Za-z]+|[0-9]{1,4})?[/_=-]*")
CAPITALS = 0.3  # joined words such as getItemById have at most this share of capitals

_TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def peak_entropy(text: str, window: int = WINDOW) -> float:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    A shorter text is one window.  Each step updates two counts and the sum of n*log2(n).
    """
    terms = _TERMS if window == WINDOW else [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total = 0.0
    for c in text[:window]:
        n = counts.get(c, 0)
        total += terms[n + 1] - terms[n]
        counts[c] = n + 1
    least, size = total, min(window, len(text))
    for gone, c in zip(text, text[window:]):
        n = counts[gone]
        total += terms[n - 1] - terms[n]
        counts[gone] = n - 1
        n = counts.get(c, 0)
        total += terms[n + 1] - terms[n]
        counts[c] = n + 1
        least = min(least, total)
    return math.log2(size) - least / size if size else 0.0


def is_random(text: str) -> bool:
    """Whether a candidate string reaches its class's entropy."""
    kind = next((c for c in CLASSES if c.characters.fullmatch(text)), None)
    if kind is None:
        return False
    if _PATH.fullmatch(text):
        return any(len(word) >= WINDOW and is_random(word) for word in re.split("[/_=-]+", text))
    if text.isalpha() and 0 < sum(map(str.isupper, text)) <= CAPITALS * len(text):
        return any(len(word) >= WINDOW and is_random(word.lower()) for word in re.findall("[A-Z]*[a-z]+", text))
    return peak_entropy(text) >= kind.bits


def _uncovered(start: int, end: int, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Parts of ``start`` to ``end`` outside all ``known`` spans, which are sorted."""
    for first, _, last in known:
        if first >= end:
            break
        if start < first:
            yield start, first
        start = max(start, last)
    if start < end:
        yield start, end


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans of one text as (start, index into KINDS, end), sorted, in code points, end exclusive.

    Matches of a known notation are leftmost and do not overlap within their kind.  What they leave
    uncovered of other long strings is added where its own entropy is high.
    """
    spans = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = sorted(spans)
    for m in _CANDIDATE.finditer(text):
        allowed = [(a.start(), -1, a.end()) for a in ALLOWED.finditer(text, m.start(), m.end())]
        explained = sorted(known + allowed) if allowed else known
        spans += [(a, 3, b) for a, b in _uncovered(m.start(), m.end(), explained) if is_random(text[a:b])]
    return sorted(spans)


def _masked(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


SPAN_TYPE = "array<struct<start:int,kind:string,end:int>>"


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: key and ``secrets``, spans in code points sorted by start.

    A null or empty text has no secrets.  Repeated rows are scanned each on their own; other columns
    are ignored.
    """
    kind_type = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.slice(lo, 1000)
                found = (find_secrets(t) if t else [] for t in part.column(1).to_pylist())
                spans = [[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in f] for f in found]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, kind_type)], [key, "secrets"])

    source = docs.select(key, text)
    return source.mapInArrow(scan, f"`{key}` {source.schema[key].dataType.simpleString()}, secrets {SPAN_TYPE}")


def mask_secrets(docs: DataFrame, mask: str = "[secret]", text: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with each run of overlapping secrets in the text replaced."""
    place = docs.columns.index(text)

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.slice(lo, 1000)
                texts = [t and _masked(t, find_secrets(t), mask) for t in part.column(place).to_pylist()]
                yield part.set_column(place, text, pa.array(texts, pa.string()))

    return docs.mapInArrow(hide, docs.schema)


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = scan_secrets(spark.read.parquet(table_path(sf_dir, "documents")))
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(k) for k in KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), count("entropy"),
    )
