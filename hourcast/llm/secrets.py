"""Secrets in texts: known credential forms, and tokens that pass as random strings.

A token is held against the alphabet it seems to be
encoded in.  Three tests ask whether its characters could be random draws: a
chi-squared test of uniform use, a runs test and a test of serial correlation.
Ordinary tokens (words, identifiers, paths) fail them.  A token is cleared where
randomness is rejected; the false-discovery rate among the cleared tokens, that is
the share of random ones let go, is controlled within each length class over the
whole corpus.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.text import stored
from hourcast.session import ship_package

#: Kinds of spans in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Tokens shorter than this have too few characters for the tests to tell them from words.
MIN_TOKEN = 14
TOKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_TOKEN},}}")

#: Tokens that look like a word or a number; shorter ones than WORDS_UNTIL are never reported.
WORD = re.compile(r"[A-Za-z]?[a-z]+|[A-Z]+|[0-9]+")
WORDS_UNTIL = 40

#: Alphabets a token may be encoded in, from the smallest: name, pattern of all its characters, number of characters.
ENCODINGS = (
    ("hex", re.compile(r"[0-9a-f]+|[0-9A-F]+"), 16),
    ("letters", re.compile(r"[a-z]+|[A-Z]+"), 26),
    ("base32", re.compile(r"[A-Z2-7]+=*"), 32),
    ("base36", re.compile(r"[0-9a-z]+|[0-9A-Z]+"), 36),
    ("base62", re.compile(r"[0-9A-Za-z]+"), 62),
    ("base64", re.compile(r"[0-9A-Za-z+/_-]+=*"), 64),
)

#: -log10 of a p-value is counted in steps of 1/10 up to this many steps.
STEPS = 400


def known_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the known credential forms, in characters."""
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]


def chi_squared_tail(x: float, df: int) -> float:
    """P(chi-squared with df degrees of freedom > x), by the Wilson-Hilferty approximation."""
    z = ((x / df) ** (1 / 3) - (1 - 2 / (9 * df))) / math.sqrt(2 / (9 * df))
    return 0.5 * math.erfc(z / math.sqrt(2))


def character_classes(size: int) -> dict[str, int]:
    """Characters of each class in an alphabet of that size."""
    return {16: {"digit": 10, "letter": 6}, 26: {"letter": 26}, 32: {"digit": 6, "letter": 26}, 36: {"digit": 10, "letter": 26}}.get(
        size, {"digit": 10, "upper": 26, "lower": 26} | ({"other": 2} if size == 64 else {})
    )


def randomness(token: str) -> float:
    """The p-value of the hypothesis that a token's characters are random draws from its alphabet.

    The smallest of the three tests' p-values times 3.
    """
    size = next(n for _, pattern, n in ENCODINGS if pattern.fullmatch(token)) if ENCODINGS[-1][1].fullmatch(token) else 64
    body = token.rstrip("=")
    codes = np.frombuffer(body.encode(), np.uint8)
    n = len(codes)
    if n < 4:
        return 0.0
    # Uniform use of single characters; the variance of the statistic is exact for short tokens.
    counts = np.bincount(codes, minlength=128)
    statistic = float((counts.astype(float) ** 2).sum()) * size / n - n
    mean, deviation = size - 1, math.sqrt(2 * (size - 1) * (n - 1) / n)
    uniform = chi_squared_tail(max(1e-9, mean + (statistic - mean) * math.sqrt(2 * mean) / deviation), size - 1)
    # Changes between character classes: words and names keep to one class for long.
    digit = (codes >= 48) & (codes <= 57)
    upper = (codes >= 65) & (codes <= 90) & (size > 36)
    lower = (codes >= 97) & (codes <= 122)
    kinds = np.where(digit, 0, np.where(upper, 1, np.where(lower | (size <= 36), 2, 3)))
    same = sum((k / size) ** 2 for k in character_classes(size).values())
    changes = int((kinds[1:] != kinds[:-1]).sum())
    runs = math.erfc(abs(changes - (n - 1) * (1 - same)) / math.sqrt(2 * (n - 1) * same * (1 - same))) if same < 1 else 1.0
    # Correlation of neighbours.
    centred = codes - codes.mean()
    spread = float((centred**2).sum())
    serial = 0.0 if spread == 0 else math.erfc(abs(float((centred[1:] * centred[:-1]).sum()) / spread + 1 / n) * math.sqrt(n / 2))
    return min(1.0, 3 * min(uniform, runs, serial))


def length_class(token: str) -> int:
    """The class in which a token is compared: its length, in powers of 2 from 20 on, apart for tokens with letters and digits."""
    mixed = re.search("[0-9]", token) is not None and re.search("[A-Za-z]", token) is not None
    return 2 * (len(token) if len(token) < 20 else 15 + len(token).bit_length()) + mixed


def random_candidates(text: str, known: list[tuple[int, str, int]]) -> list[tuple[int, int, int, int]]:
    """(start, end, length class, p-value step) of tokens outside the known spans."""
    found = []
    for m in TOKEN.finditer(text):
        token = m[0]
        if len(token) < WORDS_UNTIL and WORD.fullmatch(token):
            continue
        if any(start < m.end() and m.start() < end for start, _, end in known):
            continue
        step = min(STEPS, int(-10 * math.log10(max(randomness(token), 1e-300))))
        found.append((m.start(), m.end(), length_class(token), step))
    return found


def scan() -> Callable:
    @F.pandas_udf("known array<struct<start:int,kind:string,end:int>>, tokens array<struct<start:int,end:int,length_class:int,step:int>>")
    def spans(texts: pd.Series) -> pd.DataFrame:
        known = [known_spans(t or "") for t in texts]
        tokens = [random_candidates(t or "", k) for t, k in zip(texts, known, strict=True)]
        as_rows = lambda spans, names: [dict(zip(names, s, strict=True)) for s in spans]
        return pd.DataFrame({
            "known": [as_rows(k, ("start", "kind", "end")) for k in known],
            "tokens": [as_rows(t, ("start", "end", "length_class", "step")) for t in tokens],
        })

    return spans


def clearing_steps(counts: Iterable[tuple[int, int, int]], share: float) -> dict[int, int]:
    """For each length class, the p-value step from which on tokens are cleared (Benjamini-Hochberg).

    ``counts`` has (length class, step, tokens).  A class in which nothing can be cleared is left out.
    """
    classes: dict[int, dict[int, int]] = {}
    for length_class, step, n in counts:
        classes.setdefault(length_class, {})[step] = n
    cuts = {}
    for length_class, steps in classes.items():
        total, rejected = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):
            rejected += steps[step]
            if 10 ** (-step / 10) <= share * rejected / total:
                cuts[length_class] = step
    return cuts


def find_secrets(docs: DataFrame, path: str, share: float = 0.01) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``: structs with start, kind and end, ordered by start and kind.

    Known forms are always reported.  A further token is reported as ``random``
    where randomness is not rejected, unless it is a word or a number of fewer than
    WORDS_UNTIL characters: no test tells those from random ones.  At most ``share`` of the tokens cleared in
    a length class are expected to be random.  Positions count characters, with
    the end exclusive.  A null or empty text has no spans.
    """
    ship_package(docs.sparkSession)
    found = docs.select("doc_id", scan()(F.col("text")).alias("s")).select("doc_id", "s.known", "s.tokens")
    found = stored(found, f"{path}/spans")
    tokens = found.select(F.explode("tokens").alias("t")).groupBy("t.length_class", "t.step").count()
    # Length classes times steps: a few thousand rows at most.
    cuts = clearing_steps([tuple(r) for r in tokens.collect()], share)
    random = F.col("tokens")
    if cuts:
        cut = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair])
        random = F.filter("tokens", lambda t: t["step"] < F.coalesce(cut[t["length_class"]], F.lit(STEPS + 1)))
    span = lambda start, kind, end: F.struct(
        start.alias("start"), F.array_position(F.lit(list(KINDS)), kind).alias("place"), end.alias("end"), kind.alias("kind")
    )
    spans = F.concat(
        F.transform("known", lambda s: span(s["start"], s["kind"], s["end"])),
        F.transform(random, lambda t: span(t["start"], F.lit("random"), t["end"])),
    )
    return found.select("doc_id", F.array_sort(spans).alias("spans"))
