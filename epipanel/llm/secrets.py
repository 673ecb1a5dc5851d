"""Secrets in texts: known forms by pattern, unknown ones by how random they look.

Strings that could be encoded keys are tested against their alphabet: whether
its symbols and their kinds are as frequent as they should be, whether high and
low symbols alternate in as many runs as chance gives, and whether neighbours
are correlated. Random strings pass such tests at a known rate, which tells,
for each length class, how far the acceptance level may go before other strings
get in.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.text import map_batches
from epipanel.session import saved

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}")
KINDS = ("assign", "access", "hex", "random")

ENCODINGS = {
    "hex": "0123456789abcdef",
    "upper_hex": "0123456789ABCDEF",
    "base32": "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "upper": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "alphanumeric": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64_url": "-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
}
LENGTH_CLASSES = (24, 32, 48, 64)
LEVELS = 50
FALSE_SHARE = 0.05
# With fewer tested strings than this in all, there is nothing to estimate a level from.
LEAST_TESTED = 20


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the secrets that have a known form, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def alphabet(text: str) -> str | None:
    """The smallest encoding that could have made a string; none without both digits and letters."""
    symbols = set(text)
    if not any(c.isdigit() for c in symbols) or not any(c.isalpha() for c in symbols):
        return None
    return next((a for a in ENCODINGS.values() if symbols <= set(a)), None)


def _chi_squared(counts: np.ndarray, expected: np.ndarray) -> float:
    """Chance that random counts stray from the expected ones at least as far, by the cube-root normal form."""
    freedom = len(counts) - 1
    squared = float(((counts - expected) ** 2 / expected).sum())
    spread = 2 / (9 * freedom)
    return 0.5 * math.erfc(((squared / freedom) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))


def _kinds(symbols: str) -> np.ndarray:
    """The kind of each symbol: 0 for capitals, 1 for small letters, 2 for digits and signs."""
    return np.array([0 if c.isupper() else 1 if c.islower() else 2 for c in symbols])


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(text: str, symbols: str) -> float:
    """Smallest p value of the tests, corrected for their number; low if not random.

    Symbols are compared one by one and by kind. The latter tells names that
    are written together, which have few capitals and digits, even if short.
    """
    codes = np.array([symbols.index(c) for c in text])
    n, k = len(codes), len(symbols)
    uniform = _chi_squared(np.bincount(codes, minlength=k), np.full(k, n / k))
    kinds = _kinds(symbols)
    shares = np.bincount(kinds, minlength=3) / k
    by_kind = _chi_squared(np.bincount(kinds[codes], minlength=3)[shares > 0], n * shares[shares > 0])

    high = codes >= k // 2
    ups = int(high.sum())
    mixed = 2 * ups * (n - ups)
    if not mixed:
        return 0.0
    runs = 1 + int((high[1:] != high[:-1]).sum())
    variance = mixed * (mixed - n) / (n * n * (n - 1))
    in_runs = _two_sided((runs - 1 - mixed / n) / math.sqrt(variance)) if variance > 0 else 0.0

    centred = codes - codes.mean()
    serial = float(centred[1:] @ centred[:-1] / (centred @ centred))
    correlated = _two_sided((serial + 1 / n) * math.sqrt(n))
    return 1 - (1 - min(uniform, by_kind, in_runs, correlated)) ** 4


def _levels(tested: DataFrame) -> dict[int, float]:
    """Per length class, the lowest p value to accept.

    The p values of random strings are even between 0 and 1 and others gather
    near 0, so the upper half shows how many random ones there are. The level
    is the lowest at which at most ``FALSE_SHARE`` of the accepted strings
    exceed that number, and never the lowest one, where strings gather that
    clearly fail a test. If few strings were tested at all, only those of the
    lowest level are rejected, so that a single secret is found as well.
    """
    level = F.least(F.floor(F.col("p") * LEVELS), F.lit(LEVELS - 1)).cast("int")
    rows = tested.groupBy("size_class", level.alias("level")).count().collect()
    histograms: dict[int, np.ndarray] = {}
    for row in rows:
        histograms.setdefault(row["size_class"], np.zeros(LEVELS))[row["level"]] += row["count"]
    if sum(counts.sum() for counts in histograms.values()) < LEAST_TESTED:
        return dict.fromkeys(histograms, 1 / LEVELS)
    found = {}
    for size_class, counts in histograms.items():
        random_each = counts[LEVELS // 2 :].mean()
        accepted = counts[::-1].cumsum()[::-1]
        excess = accepted - random_each * np.arange(LEVELS, 0, -1)
        fitting = np.flatnonzero((excess <= FALSE_SHARE * accepted) & (accepted > 0))
        if len(fitting):
            found[size_class] = max(int(fitting[0]), 1) / LEVELS
    return found


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every whole text; returns (id, spans).

    ``spans`` holds ``kind``, ``start`` and ``end`` (code points, end
    exclusive), by start and then kind: ``assign`` (a value given to a
    password, secret, token or key), ``access`` (cloud access key ids),
    ``hex`` (32 digits and more) and ``random`` (other strings that pass the
    randomness tests). A null text counts as empty. One row comes out for
    each row that goes in; other columns are ignored.
    """
    span = "array<struct<start:bigint,kind:int,end:bigint>>"

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        known, tested = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            spans = known_secrets(text)
            known.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
            tests = []
            for m in CANDIDATE.finditer(text):
                body = m[0].rstrip("=")
                symbols = alphabet(body)
                if symbols and not any(a < m.end() and m.start() < b for a, _, b in spans):
                    size_class = sum(len(body) >= size for size in LENGTH_CLASSES)
                    p = randomness(body, symbols)
                    tests.append({"start": m.start(), "end": m.end(), "size_class": size_class, "p": p})
            tested.append(tests)
        spot = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
        test = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("size_class", pa.int32()), ("p", pa.float64())])
        return {
            "id": batch.column(0),
            "known": pa.array(known, pa.list_(spot)),
            "tested": pa.array(tested, pa.list_(test)),
        }

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    tests = "array<struct<start:bigint,end:bigint,size_class:int,p:double>>"
    found = saved(map_batches(rows, work, f"id {kind}, known {span}, tested {tests}"), "secrets")
    levels = _levels(found.select(F.inline("tested")))

    def accepted(test):
        passes = F.lit(False)
        for size_class, level in levels.items():
            passes |= (test["size_class"] == size_class) & (test["p"] >= level)
        return passes

    more = F.transform(
        F.filter("tested", accepted),
        lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end")),
    )
    kinds = F.array(*map(F.lit, KINDS))
    spans = F.transform(
        F.array_sort(F.concat("known", more)),
        lambda s: F.struct(F.get(kinds, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return found.select(F.col("id").alias(id_col), spans.alias("spans"))
