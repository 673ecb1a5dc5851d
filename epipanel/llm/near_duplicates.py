"""Near-duplicate documents by MinHash bands and odd sketches.

Every document becomes a set of word shingles. MinHash samples of the set,
cut into bands, put similar documents into common buckets. The same samples
folded into a parity bitmap (an odd sketch) let two bucket members be compared
by the number of bits in which their bitmaps differ. Pairs that may reach the
threshold are confirmed on their full sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.components import connected_components
from epipanel.llm.text import map_batches, word_hashes, words
from epipanel.session import saved

# A pair at similarity 0.8 shares no bucket with probability (1 - 0.8^5)^30 < 1e-5.
BANDS = 30
BAND_ROWS = 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 1024
# Standard errors by which an estimate may miss the threshold before a pair is dropped.
SLACK = 5.0
# Members of one bucket that a task compares at a time.
BLOCK = 1000
# Shingles hashed at a time, to bound the memory of a task.
CHUNK = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, SAMPLES, dtype=np.uint64)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles; a shorter text is one shingle."""
    hashes = word_hashes(words(text))
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    mixed = np.full(count, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : k + count]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def sketch_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (n, BANDS) and odd sketches (n, SKETCH_BITS / 8) of non-empty sets."""
    n = len(sets)
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    samples = np.empty((n, SAMPLES), np.uint64)
    for k in range(SAMPLES):
        samples[:, k] = np.minimum.reduceat((flat * _FACTORS[k] + _SHIFTS[k]) >> np.uint64(20), starts)
    mixed = (samples + _SHIFTS) * _MIX
    mixed ^= mixed >> np.uint64(31)
    keys = np.zeros((n, BANDS), np.uint64)
    for k in range(BAND_ROWS):
        keys = (keys ^ mixed[:, k::BAND_ROWS]) * _MIX
        keys ^= keys >> np.uint64(32)
    bits = np.zeros((n, SKETCH_BITS), np.uint8)
    rows = np.arange(n)
    for k in range(SAMPLES):
        bits[rows, (mixed[:, k] >> np.uint64(40)).astype(np.int64) % SKETCH_BITS] ^= 1
    return keys.view(np.int64), np.packbits(bits, axis=1)


def most_differing_bits(threshold: float) -> int:
    """Bits in which two odd sketches may differ while the pair may still reach ``threshold``."""
    least = threshold - SLACK * math.sqrt(threshold * (1 - threshold) / SAMPLES)
    differing = 2 * SAMPLES * (1 - max(least, 0.0))
    expected = SKETCH_BITS / 2 * (1 - math.exp(-2 * differing / SKETCH_BITS))
    return math.ceil(expected + SLACK)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    def work(batch: pa.RecordBatch) -> dict[str, object]:
        ids, texts = batch.column(0), batch.column(1)
        counts, set_keys, bands, sketches = [], [], [], []
        at = 0
        while at < len(texts):
            chunk, held = [], 0
            while at < len(texts) and held < CHUNK:
                chunk.append(shingle_set(texts[at].as_py(), size))
                held += len(chunk[-1])
                at += 1
            full = [s for s in chunk if len(s)]
            keys, odd = sketch_sets(full) if full else (None, None)
            row = 0
            for s in chunk:
                counts.append(len(s))
                set_keys.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                bands.append(keys[row] if len(s) else None)
                sketches.append(odd[row].tobytes() if len(s) else None)
                row += bool(len(s))
        return {
            "id": ids,
            "n_shingles": pa.array(counts, pa.int64()),
            "set_key": pa.array(set_keys, pa.binary()),
            "bands": pa.array(bands, pa.list_(pa.int64())),
            "sketch": pa.array(sketches, pa.binary()),
        }

    return map_batches(
        docs, work, "id bigint, n_shingles bigint, set_key binary, bands array<bigint>, sketch binary"
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) with close sketches whose full shingle sets are similar enough."""
    most = most_differing_bits(percent / 100)

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        known: dict[int, np.ndarray] = {}

        def full_set(node: int, text: pa.Scalar) -> np.ndarray:
            if node not in known:
                if len(known) > 200:
                    known.clear()
                known[node] = shingle_set(text.as_py(), size)
            return known[node]

        bits = [np.frombuffer(b"".join(batch[c].to_pylist()), np.uint64) for c in ("sketch_a", "sketch_b")]
        close = np.bitwise_count(bits[0] ^ bits[1]).reshape(batch.num_rows, -1).sum(axis=1) <= most
        batch = batch.filter(pa.array(close))
        keep = []
        for a, b, x, y in zip(*(batch[c] for c in ("a", "b", "text_a", "text_b")), strict=True):
            first, second = full_set(a.as_py(), x), full_set(b.as_py(), y)
            common = len(np.intersect1d(first, second, assume_unique=True))
            keep.append(100 * common >= percent * (len(first) + len(second) - common))
        kept = batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
        return {"a": kept.column(0), "b": kept.column(1)}

    both = pairs
    for side in ("a", "b"):
        both = both.join(texts.toDF(side, f"text_{side}", f"sketch_{side}"), side)
    return map_batches(both, work, "a bigint, b bigint")


def _stars(buckets: DataFrame, leader: str) -> DataFrame:
    """Pair one leader of each bucket with the members of other components, at most n - 1 pairs for n members."""
    leaders = buckets.groupBy("bucket").agg(F.expr(leader).alias("leader"))
    return (
        buckets.join(leaders, "bucket")
        .filter("root <> leader.root")
        .select(F.least("leader.node", "node").alias("a"), F.greatest("leader.node", "node").alias("b"))
        .distinct()
    )


def _unsettled(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the buckets that still hold several components, with their component."""
    labelled = buckets.join(connected_components(links), "node", "left").select(
        "bucket", "node", F.coalesce("root", "node").alias("root")
    )
    labelled = saved(labelled, "near_duplicates")
    open_buckets = labelled.groupBy("bucket").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")
    )
    return saved(
        labelled.join(open_buckets.filter("low <> high").select("bucket", "n"), "bucket"), "near_duplicates"
    )


def _links_across(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between different components that meet in a bucket.

    A bucket is cut into blocks and every two blocks meet in one group, so a
    group never holds more than about two blocks. Members with close sketches
    are compared on their full sets; components that a link joins count as one
    from then on, so a group gives fewer links than it has components.
    """
    most = most_differing_bits(percent / 100)

    def full_sets(batch: pa.RecordBatch) -> dict[str, object]:
        sets = [shingle_set(text.as_py(), size).tobytes() for text in batch.column(1)]
        return {"node": batch.column(0), "sketch": batch.column(2), "shingles": pa.array(sets, pa.binary())}

    nodes = members.select(F.col("node").alias("id")).distinct()
    sets = map_batches(
        texts.join(nodes, "id", "left_semi"), full_sets, "node bigint, sketch binary, shingles binary"
    )
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    cells = (
        members.join(sets, "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("i", F.least("block", "other"))
        .withColumn("j", F.greatest("block", "other"))
    )

    def compare(table: pa.Table) -> pa.Table:
        node, label, block = (table[c].to_numpy().copy() for c in ("node", "root", "block"))
        bits = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(node), -1)
        shingles = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in shingles])
        crossing = table["i"][0].as_py() != table["j"][0].as_py()
        names, counts = np.unique(label, return_counts=True)
        a, b = [], []
        # Every pair of components has a member outside the largest one.
        for k in np.flatnonzero(label != names[np.argmax(counts)]):
            wanted = label != label[k]
            if crossing:
                wanted &= block != block[k]
            at = np.flatnonzero(wanted)
            at = at[np.bitwise_count(bits[at] ^ bits[k]).sum(axis=1) <= most]
            if not len(at):
                continue
            others = np.concatenate([shingles[y] for y in at])
            places = np.minimum(np.searchsorted(shingles[k], others), sizes[k] - 1)
            starts = np.cumsum(sizes[at]) - sizes[at]
            common = np.add.reduceat((shingles[k][places] == others).astype(np.int64), starts)
            linked = at[100 * common >= percent * (sizes[at] + sizes[k] - common)]
            joined, first = np.unique(label[linked], return_index=True)
            a += [node[k]] * len(first)
            b += node[linked[first]].tolist()
            label[np.isin(label, joined)] = label[k]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    columns = ["bucket", "i", "j", "node", "root", "block", "sketch", "shingles"]
    return cells.select(columns).groupBy("bucket", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (set size),
    ``component_id`` (the smallest id that a chain of links reaches) and
    ``kept`` (whether the row is that document).

    Documents with equal sets share one node. Each node is first compared with
    one leader of its buckets, then, where a bucket still spans several
    components, with another leader per bucket, and at last with the members
    of the other components; so large groups of copies never expand into all
    their pairs and no link between components is skipped.

    Null and blank texts have an empty set and link with nothing. A null id
    gives a null component and is kept. Rows that share an id count as one
    document. Other columns are ignored, and an empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = saved(_signatures(docs, shingle_words), "near_duplicates")
    linked = rows.filter("id IS NOT NULL AND set_key IS NOT NULL")
    nodes = saved(linked.groupBy("set_key").agg(F.min("id").alias("node")), "near_duplicates")
    distinct_sets = linked.join(
        nodes.withColumnRenamed("node", "id"), ["set_key", "id"], "left_semi"
    ).withColumnRenamed("id", "node")
    banded = saved(distinct_sets.select("node", F.explode("bands").alias("bucket")), "near_duplicates")
    # Most buckets hold one document; only the others go on.
    shared = banded.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    buckets = saved(
        banded.join(shared.filter("low < high").select("bucket"), "bucket").distinct(), "near_duplicates"
    )
    # Only these documents are compared, so all later steps leave the other texts alone.
    compared = distinct_sets.join(buckets.select("node").distinct(), "node", "left_semi")
    sketches = compared.select(F.col("node").alias("id"), "sketch").distinct()
    texts = saved(docs.join(sketches, "id").select("id", "text", "sketch"), "near_duplicates")

    alone = buckets.withColumn("root", F.col("node"))
    first = _stars(alone, "min(struct(node, root))").groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = saved(_confirmed(first, texts, shingle_words, percent), "near_duplicates")
    members = _unsettled(buckets, links)
    more = _confirmed(
        _stars(members, "min_by(struct(node, root), xxhash64(node, bucket))"), texts, shingle_words, percent
    )
    links = saved(links.unionByName(more), "near_duplicates")
    members = _unsettled(members.select("bucket", "node"), links)
    last = _links_across(members, texts, shingle_words, percent)
    components = saved(connected_components(links.unionByName(last)), "near_duplicates")

    labels = nodes.join(components, "node", "left").select(
        "set_key", F.coalesce("root", "node").alias("root")
    )
    labels = saved(labels, "near_duplicates")
    found = F.coalesce("root", "id")
    return rows.join(labels, "set_key", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        found.alias("component_id"),
        F.coalesce(found == F.col("id"), F.lit(True)).alias("kept"),
    )
