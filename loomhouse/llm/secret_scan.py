"""Finds credentials in texts: known shapes, and strings too random to be words.

Known shapes are assignments to password-like names, access key ids and long
hexadecimal strings. Besides, a window slides over every long candidate
string, once for each class of characters, and the Shannon entropy of its
characters is kept up to date by adding one count and taking one away. Windows
near the most their class can reach mark a secret. Strings on the allow-list
(identifiers, example keys, alphabets) are suppressed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.llm.text import read_documents

WINDOW = 20
MASK = "[SECRET]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Character classes, and the entropy in bits from which a window is random. For keys of one
# letter case with digits, and of both cases, 98 % of random windows have as much.
CLASSES = (
    (re.compile(r"[0-9A-Fa-f]{%d,}" % WINDOW), 3.0),
    (re.compile(r"[A-Z0-9]{%d,}" % WINDOW), 3.4),
    (re.compile(r"[a-z0-9]{%d,}" % WINDOW), 3.44),
    (re.compile(r"[A-Za-z0-9]{%d,}" % WINDOW), 3.7),
    (re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW), 3.9),
)
# Strings that look random and are not secret: a published example key, unique identifiers, examples, runs of the alphabet.
_LATER = "ijklmnopqrstuvwxyz"
ALLOWED = re.compile(
    r"wJalrXUtnFEMI[/+]K7MDENG[/+]bPxRfiCYEXAMPLEKEY|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|example|placeholder|xxxx+|"
    r"0123456789|abcdefgh" + "".join(f"(?:{c}" for c in _LATER) + ")?" * len(_LATER), re.I)
_TERM = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]
Span = tuple[str, int, int]


def known_spans(text: str) -> list[Span]:
    """(kind, start, end) of the known shapes, by start and then kind."""
    found = [(m.start(), 0, "assign", m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in _HEX.finditer(text)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def random_stretch(text: str, least: float) -> tuple[int, int] | None:
    """The part of ``text`` covered by windows with ``least`` bits of entropy or more."""
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, 0  # total: sum of n log n over the window's characters
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _TERM[n + 1] - _TERM[n]
        if i >= WINDOW - 1:
            if log2(WINDOW) - total / WINDOW >= least:
                first, last = i - WINDOW + 1 if first is None else first, i + 1
            old = text[i - WINDOW + 1]
            n = counts[old]
            counts[old] = n - 1
            total += _TERM[n - 1] - _TERM[n]
    return None if first is None else (first, last)


def _outside(start: int, end: int, cuts: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of start:end that no cut covers."""
    for a, b in sorted(cuts):
        if a >= end:
            break
        if a > start:
            yield start, a
        start = max(start, b)
    if start < end:
        yield start, end


def random_spans(text: str, known: list[Span]) -> list[Span]:
    """Random stretches outside the known spans that mix letters and digits, joined where classes overlap.

    Known and allowed strings end a candidate, and what lies beside them is
    judged by itself. Hexadecimal digits in the midst of a longer word belong to
    it: the word is judged as a whole, and its other parts are returned.
    """
    inner = [(a, b) for kind, a, b in known if kind == "hex" and (text[a - 1: a].isalnum() or text[b: b + 1].isalnum())]
    cuts = [(a, b) for _, a, b in known if (a, b) not in inner]
    found = []
    for candidate in _CANDIDATE.finditer(text):
        if candidate[0].isalpha() or candidate[0].isdigit():
            continue
        allowed = [m.span() for m in ALLOWED.finditer(text, *candidate.span())]
        for start, end in _outside(*candidate.span(), cuts + allowed):
            parts = []
            for members, least in CLASSES:
                for run in members.finditer(text, start, end):
                    mixed = any(c.isdigit() for c in run[0]) and any(c.isalpha() for c in run[0])
                    if mixed and (part := random_stretch(run[0], least)):
                        parts.append((run.start() + part[0], run.start() + part[1]))
            if parts:
                stretch = min(a for a, _ in parts), max(b for _, b in parts)
                found += [("random", a, b) for a, b in _outside(*stretch, cuts + inner)]
    return found


def secret_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The known shapes, and all spans: those and the random strings outside them."""
    known = known_spans(text)
    extra = random_spans(text, known)
    return known, sorted(known + extra, key=lambda s: s[1]) if extra else known


def mask(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _scan(with_text: bool):
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for value in batch:
                text = value.as_py() or ""
                known, spans = secret_spans(text)
                row = {"known": [f"{k}:{a}:{b}" for k, a, b in known], "spans": [f"{k}:{a}:{b}" for k, a, b in spans]}
                rows.append(row | ({"masked_text": mask(text, spans)} if with_text else {}))
            kinds = [("known", pa.list_(pa.string())), ("spans", pa.list_(pa.string()))]
            yield pa.array(rows, pa.struct(kinds + [("masked_text", pa.string())] * with_text))
    return scan


def scan_secrets(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """``docs`` with known, spans and masked_text.

    Spans are strings kind:start:end in characters, the end exclusive, by
    start: known has the known shapes, spans also the random strings.
    masked_text is the text with every span replaced by a mark. Null and empty
    texts have no spans. Rows are scanned by themselves. Input columns named
    like a result column are replaced.
    """
    fields = ["known", "spans"] + ["masked_text"] * with_text
    scan = F.arrow_udf(_scan(with_text), "known array<string>, spans array<string>" + ", masked_text string" * with_text)
    docs = docs.drop(*fields)
    return docs.withColumn("_found", scan("text")).select(*docs.columns, *(f"_found.{f}" for f in fields))


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """How many secrets of each known kind every document has, and where all of them lie."""
    found = scan_secrets(read_documents(spark, base).select("doc_id", "text"), with_text=False)

    def count(kind: str):
        return F.size(F.filter("known", lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(F.array_join("known", ","), 256).alias("base_sha256"), F.array_join("spans", ",").alias("spans"))
