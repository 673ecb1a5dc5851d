"""Personal data in texts, and the words that give it away.

Mail addresses, IP addresses, card and phone numbers are found by their form.
A word may reveal one of them just as well: if most of the documents that hold
it also hold the same address or number, whoever reads the word knows the
entity. Such words are found from document counts and removed wherever they
stand.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.text import map_batches, word_hashes, words
from epipanel.session import saved

KINDS = ("email", "ip", "card", "phone", "term")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")

# A term reveals an entity if this share of its documents holds the entity, and
# if chance would hardly (in any of the pairs tested) bring them together so often.
REVEALING_SHARE = 0.5
SIGNIFICANCE = 0.01
# Documents with the same entities are copies if one of these sketches is equal:
# each is the least hash of three words in a row.
SKETCHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
# Revealing terms that one pass over the texts looks for; more take more passes.
TERMS_PER_PASS = 200_000


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def find_mails(text: str) -> list[tuple[int, int]]:
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in MAIL_NAME:
            start -= 1
        domain = MAIL_DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(free, at + 1))
    return found


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of all personal data with a known form, by kind and start."""
    found = [(0, a, b) for a, b in find_mails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _terms(text: str, entities: list[tuple[int, int, int]]) -> set[str]:
    """Lower-cased terms outside the entities."""
    parts, at = [], 0
    for _, start, end in sorted(entities, key=lambda e: e[1]):
        parts.append(text[at:start])
        at = max(at, end)
    return set(TERM.findall(" ".join([*parts, text[at:]]).lower()))


def _sketches(text: str, entities: list[str]) -> list[int]:
    """Numbers that texts with the same entities and nearly the same words share."""
    hashes = word_hashes([b"", b"", *words(text.encode())])
    runs = hashes[2:] + hashes[1:-1] * SKETCHES[0] + hashes[:-2] * SKETCHES[1]
    least = [(runs * factor).min() if len(runs) else factor for factor in SKETCHES]
    own = word_hashes(["\n".join(entities).encode()])
    return (np.array(least, np.uint64) ^ own).view(np.int64).tolist()


def _digest(text: str) -> int:
    return int(word_hashes([text.encode()]).view(np.int64)[0])


def revealing_terms(texts: DataFrame) -> DataFrame:
    """(term) that reveals one entity of ``texts`` (text).

    An entity that only one document holds, copies aside, reveals nothing about
    its words: all words found only there would be as suspicious.
    """

    def summarize(batch: pa.RecordBatch) -> dict[str, object]:
        rows = []
        for text in batch.column(0).to_pylist():
            text = text or ""
            values = sorted({text[start:end].lower() for _, start, end in find_entities(text)})
            rows.append((_digest(text), values, *_sketches(text, values)))
        columns = list(zip(*rows))
        return {"digest": columns[0], "values": pa.array(columns[1], pa.list_(pa.string()))} | {
            f"sketch{k}": column for k, column in enumerate(columns[2:])
        }

    names = [f"sketch{k}" for k in range(len(SKETCHES))]
    kinds = ", ".join(f"{name} bigint" for name in names)
    single = saved(map_batches(texts, summarize, f"digest bigint, values array<string>, {kinds}"), "personal_data")
    for name in names:
        single = single.dropDuplicates([name])
    single = saved(single.select("digest", "values"), "personal_data")
    n_docs = single.count()
    holders = single.select("digest", F.explode("values").alias("entity"))
    repeated = holders.groupBy("entity").agg(F.count("*").alias("holding")).filter("holding > 1")
    holders = saved(holders.join(repeated, "entity"), "personal_data")

    def list_terms(batch: pa.RecordBatch) -> dict[str, object]:
        rows = [(text, found) for text in batch.column(0).to_pylist() if text and (found := find_entities(text))]
        return {
            "digest": pa.array([_digest(text) for text, _ in rows], pa.int64()),
            "terms": pa.array([list(_terms(text, entities)) for text, entities in rows], pa.list_(pa.string())),
        }

    together = (
        map_batches(texts, list_terms, "digest bigint, terms array<string>")
        .join(holders.select("digest").distinct(), "digest", "left_semi")
        .dropDuplicates(["digest"])
        .join(holders, "digest")
        .select("entity", "holding", F.explode("terms").alias("term"))
        .groupBy("entity", "holding", "term")
        .agg(F.count("*").alias("both"))
    )
    together = saved(together, "personal_data")
    tests = together.count()
    together = together.filter("both > 1")
    found = None
    for block in _blocks(together.select("term").distinct()):
        wanted = frozenset(block)

        def look_for(batch: pa.RecordBatch, wanted: frozenset = wanted) -> dict[str, object]:
            rows = [text or "" for text in batch.column(0).to_pylist()]
            terms = [list(wanted & _terms(text, find_entities(text))) for text in rows]
            return {
                "digest": [_digest(text) for text in rows],
                "terms": pa.array(terms, pa.list_(pa.string())),
            }

        part = (
            map_batches(texts, look_for, "digest bigint, terms array<string>")
            .filter(F.size("terms") > 0)
            .join(single.select("digest"), "digest", "left_semi")
            .dropDuplicates(["digest"])
            .select(F.explode("terms").alias("term"))
        )
        found = part if found is None else found.unionByName(part)
    if found is None:
        return together.select("term")
    totals = found.groupBy("term").agg(F.count("*").alias("total"))
    share, usual = F.col("both") / F.col("total"), F.col("holding") / n_docs
    # Chernoff's bound on the chance of so many common documents.
    apart = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    surprise = F.col("total") * (share * F.log(share / usual) + apart)
    revealing = (share >= REVEALING_SHARE) & (share > usual) & (surprise >= math.log(max(tests, 1) / SIGNIFICANCE))
    return together.join(totals, "term").filter(revealing).select("term").distinct()


def _blocks(terms: DataFrame) -> list[list[str]]:
    """The terms in blocks of bounded size; reads them one block at a time."""
    n = math.ceil(terms.count() / TERMS_PER_PASS)
    part = F.pmod(F.xxhash64("term"), F.lit(max(n, 1)))
    return [[row["term"] for row in terms.filter(part == k).collect()] for k in range(n)]


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text; returns (id, text, spans, clean_text).

    ``spans`` holds ``kind``, ``start`` and ``end`` (code points, end
    exclusive), by kind and then start: ``email``, ``ip``, ``card``,
    ``phone`` and ``term`` (words that reveal one of them). ``clean_text`` has
    each span replaced by its kind in angle brackets. A null text has no spans
    and stays null. One row comes out for each row that goes in; other columns
    are ignored.
    """
    spans = "array<struct<kind:int,start:bigint,end:bigint>>"
    spot = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]

    blocks = _blocks(saved(revealing_terms(rows.select("text")), "personal_data"))
    wanted = frozenset(term for block in blocks for term in block)

    def clean(batch: pa.RecordBatch) -> dict[str, object]:
        # All in one function: each further one would take another Python worker for every task.
        found, texts = [], []
        for text in batch.column(1).to_pylist():
            spans = find_entities(text or "")
            if wanted and text and not wanted.isdisjoint(TERM.findall(text.lower())):
                spans += [(4, *m.span()) for m in TERM.finditer(text) if m[0].lower() in wanted]
            parts, at = [], 0
            for kind, start, end in sorted(spans, key=lambda s: (s[1], s[0])):
                if start >= at:
                    parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
                at = max(at, end)
            found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            texts.append("".join(parts) + text[at:] if parts else text)
        return {
            "id": batch.column(0),
            "text": batch.column(1),
            "entities": pa.array(found, spot),
            "clean_text": pa.array(texts, pa.string()),
        }

    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(
        "entities",
        lambda s: F.struct(F.get(kinds, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return map_batches(rows, clean, f"id {kind}, text string, entities {spans}, clean_text string").select(
        F.col("id").alias(id_col), F.col("text").alias(text_col), named.alias("spans"), "clean_text"
    )
