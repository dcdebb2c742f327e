"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written by the book. A character tagger, trained on
spans those patterns label in a sample of the documents and on other ways of
writing the same data, adds what they miss. What it adds must pass the same
checks of digits and ranges and may not touch a span that is already found.
"""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.span_tagger import Tagger, classes
from cohortlens.llm.texts import text_column, with_struct

KINDS = ["email", "ip", "card", "phone"]
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

# Documents and characters of each that the tagger learns from.
SAMPLE_DOCUMENTS = 1500
SAMPLE_CHARS = 50_000
LENGTH = 64

Span = tuple[int, int, int]  # start, kind, end


def digits(text: str) -> list[int]:
    return [int(char) for char in text if "0" <= char <= "9"]


def luhn(numbers: list[int]) -> bool:
    return (sum(numbers[-1::-2]) + sum(sum(divmod(2 * n, 10)) for n in numbers[-2::-2])) % 10 == 0


def valid(kind: int, text: str) -> bool:
    """Whether a span of ``kind`` has the numbers that such data has."""
    if kind == 0:
        return True
    if kind == 1:
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))
    numbers = digits(text)
    return 14 <= len(numbers) <= 19 and luhn(numbers) if kind == 2 else 10 <= len(numbers) <= 15


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and kind; in time linear in the text."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        if match := DOMAIN.match(text, at):
            start = at
            while start > after and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < at:
                found.append((start, 0, match.end()))
                after = match.end()
        at = text.find("@", max(at + 1, after))
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        found.extend((m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(kind, m.group()))
    return sorted(found)


def written(kind: int, random: np.random.Generator) -> str:
    """Invented data of ``kind`` in a form of its own; kind -1 gives numbers that are not personal."""
    number = lambda n: "".join(map(str, random.integers(0, 10, n)))
    word = lambda: "".join(random.choice(list("abcdefghiklmnoprstu"), random.integers(3, 9)))
    forms = {
        0: lambda: f"{word()}{random.choice(['.', '_', ''])}{word()}{random.choice(['@', '@', ' @ ', ' (at) '])}{word()}.{random.choice(['com', 'org', 'net'])}",
        1: lambda: ".".join(map(str, random.integers(0, 256, 4))),
        2: lambda: random.choice([" ", "-", ".", ""]).join(number(4) for _ in range(4)),
        3: lambda: random.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "+1 ({}) {}-{}", "+{} {} {}"]).format(number(3), number(3), number(4)),
        -1: lambda: random.choice([number(random.integers(1, 9)), f"20{number(2)}-{number(2)}-{number(2)}", f"{number(1)}.{number(1)}.{number(1)}",
                                   f"{number(2)}:{number(2)}", f"{number(3)}.{number(2)}", f"({number(2)})"]),
    }
    return str(forms[kind]())


def examples(texts: list[str], seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``texts`` and the tags of their characters, half of them with data written in."""
    random, rows, tags = np.random.default_rng(seed), [], []
    for text in texts:
        spans = base_spans(text)
        places = [max(0, start - int(random.integers(0, 40))) for start, _, _ in spans[:4]] + [int(random.integers(0, max(1, len(text) - LENGTH)))]
        for place in places:
            part, mark = text[place:place + LENGTH], np.zeros(LENGTH, np.int8)
            for start, kind, end in reversed(spans):
                mark[max(0, start - place):max(0, end - place)] = kind + 1
            rows.append(np.resize(np.append(classes(part.ljust(LENGTH)), 0), LENGTH))
            tags.append(mark)
            kind, cut = int(random.integers(-1, 4)), int(random.integers(0, 30))
            new, clean = written(kind, random), re.sub(r"[0-9@+]", "", part)
            rows.append(classes(f"{clean[:cut]} {new} {clean[cut:]}".ljust(LENGTH)[:LENGTH]))
            mark, start = np.zeros(LENGTH, np.int8), len(clean[:cut]) + 1
            mark[start:start + len(new)] = kind + 1
            tags.append(mark)
    return np.array(rows), np.array(tags)


def sample(docs: DataFrame) -> pd.DataFrame:
    """SAMPLE_DOCUMENTS different documents, or all if there are fewer, none longer than SAMPLE_CHARS.

    They are those with the smallest hashes of doc_id and text. The hashes are
    compared first, so only texts of the sample travel.
    """
    keyed = docs.where(F.length("text") <= SAMPLE_CHARS).select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    smallest = keyed.select("key").distinct().orderBy("key").limit(SAMPLE_DOCUMENTS)
    last = smallest.agg(F.max("key")).first()[0]
    chosen = keyed.where(F.col("key") <= F.lit(last).cast("long")).distinct().orderBy("key").limit(SAMPLE_DOCUMENTS)
    return chosen.toPandas().sort_values(["doc_id", "key"])


def train(docs: DataFrame) -> Tagger:
    """A tagger trained on a sample of the documents."""
    return Tagger(len(KINDS)).fit(*examples(sample(docs)["text"].tolist() or [""]))


def tagged_spans(text: str, tags: np.ndarray, base: list[Span]) -> list[Span]:
    """What the tagger adds to ``base``."""
    marked = np.flatnonzero(tags)
    if not len(marked):
        return []
    breaks = np.flatnonzero((np.diff(marked) > 1) | (np.diff(tags[marked]) != 0)) + 1
    found = []
    for run in np.split(marked, breaks):
        kind, start, end = int(tags[run[0]]) - 1, int(run[0]), int(run[-1]) + 1
        while start < end and not (text[start].isalnum() or text[start] in "(+"):
            start += 1
        while start < end and not text[end - 1].isalnum():
            end -= 1
        part = text[start:end]
        shaped = {0: r"\S+ ?(@|\(at\)) ?\S+\.\w+", 1: r"\d+(\.\d+){3}", 2: r"\d[\d .-]+\d", 3: r"[(+]?\d[\d ().-]+\d"}[kind]
        cut = (text[start - 1:start] + text[end:end + 1]).strip()
        if (re.fullmatch(shaped, part, re.ASCII) and valid(kind, part) and not any(char.isdigit() for char in cut)
                and (kind < 2 or not part.isdigit()) and all(end <= s or e <= start for s, _, e in base)):
            found.append((start, kind, end))
    return found


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every span, or run of overlapping spans, replaced by its first kind in brackets."""
    parts, after = [], 0
    for start, kind, end in spans:
        if start >= after:
            parts += [text[after:start], f"[{KINDS[kind].upper()}]"]
        after = max(after, end)
    return "".join([*parts, text[after:]]) if parts else text


def _column(docs: DataFrame, tagger: Tagger, schema: str, make_row):
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def make():
        def work(texts: list[str]) -> pd.DataFrame:
            rows = []
            for text, tags in zip(texts, shared.value.tag(texts)):
                base = base_spans(text)
                rows.append(make_row(text, base, sorted(base + tagged_spans(text, tags, base))))
            return pd.DataFrame(rows, columns=[field.split(" ")[0] for field in schema.split(", ")])
        return work

    return text_column(make, schema)("text")


def find_personal_data(docs: DataFrame, tagger: Tagger, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: doc_id), the number of pattern spans by kind, their digest, and all spans.

    Spans are written kind:start:end in code points, end exclusive, by start and
    kind. A null or empty text has none. Repeated rows stay repeated.
    """
    def row(text: str, base: list[Span], spans: list[Span]) -> tuple:
        return *(sum(kind == k for _, kind, _ in base) for k in range(4)), sha256(joined(base).encode()).hexdigest(), joined(spans)

    schema = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return with_struct(docs, _column(docs, tagger, schema, row), keep or ["doc_id"])


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets; null texts stay null."""
    masks = _column(docs, tagger, "masked string", lambda text, base, spans: (masked(text, spans),))
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masks["masked"]))
