"""Text scores from a probabilistic suffix tree over words.

A text is a row of words and one end. The chance of each is taken from the
longest run of preceding words that the tree keeps; the shortest context, no
word at all, is the word counts. These leave room for words that training
lacks: as much as the words seen only once have, since each of them was
unknown when it was met.

Words are known by 64-bit hashes, made for all texts of a batch at once.
"""

from __future__ import annotations

from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.llm.suffix_tree import (
    LEAST_COUNT,
    ROWS,
    group_of,
    longer,
    packed,
    passes,
    places,
    run_filter,
    run_values,
    unpacked,
)
from epipanel.llm.text import map_batches, map_groups, word_hashes
from epipanel.session import saved, ship_package, temporary

# Bytes that no UTF-8 text holds mark the start and the end of a text.
START, END = b"\xfe", b"\xff"
# A number for each byte: the same for both cases of A to Z, none for white space.
BYTES = word_hashes([bytes([k]).lower() for k in range(256)])
BYTES[[9, 10, 11, 12, 13, 32]] = 0
SPELLING = np.uint64(0xC2B2AE3D27D4EB4F)
# Their product is 1 in 64 bits.
INVERSE = np.uint64(pow(int(SPELLING), -1, 2**64))
# Texts that are hashed at once.
TOGETHER = 50
# Longest context in words.
DEPTH = 3
# Runs with at least one in this many tokens are looked up in each task (their
# number is bounded by this); the others are joined.
FREQUENT = 1_000_000
# Symbols of the training texts for each group of the others.
LOOKED_UP = 3_000_000
# What is known of a run and summed up over those of a text.
SUMS = ("known", "base", "value")


def read_texts(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts between a start mark and an end, and the length of each text."""
    marked = [b"%b %b %b " % (START, text or b"", END) for text in texts]
    # Small arrays are made in memory that the last ones left.
    parts = [marked[start : start + TOGETHER] for start in range(0, len(marked), TOGETHER)]
    longest = max(sum(map(len, part)) for part in parts)
    powers = [np.cumprod(np.full(longest, factor)) for factor in (SPELLING, INVERSE)]
    return tuple(map(np.concatenate, zip(*(_read(part, *powers) for part in parts))))


def _read(marked: list[bytes], powers: np.ndarray, inverse: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = np.take(BYTES, np.frombuffer(b"".join(marked), np.uint8), mode="clip")
    filled = codes != 0
    starts = np.flatnonzero(filled & ~np.concatenate([[False], filled[:-1]]))
    codes *= powers[: len(codes)]
    ends = np.cumsum([len(text) for text in marked])
    # Powers count from the first text on; those before the word are taken back.
    hashes = np.add.reduceat(codes, starts) * inverse[starts] * SPELLING
    # Unlike sums, these can't add up to the hash of another run of words.
    hashes = (hashes ^ hashes >> np.uint64(32)) * SPELLING
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)


def count_words(texts: DataFrame) -> DataFrame:
    """(run, n) for the words and ends of all texts."""

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        symbols, sizes = read_texts(batch.column(0).to_pylist())
        run, n = np.unique(symbols[places(sizes) > 0], return_counts=True)
        return {"run": run.view(np.int64), "n": n}

    return map_batches(texts, work, "run bigint, n bigint", ROWS).groupBy("run").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, *, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by a suffix tree and by plain word frequencies.

    Both learn from the rows where ``train`` holds. Returns one row per input
    row: the id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens`` (all training tokens), ``base_score`` (log10
    probability by word counts with one added) and ``score`` (log10 probability
    of each word after the words before it). Both are over the known words and
    one unknown word that stands for all others.

    A null text counts as empty: just its end. With no rows to learn from,
    every word is the unknown one and all scores are 0. Other columns are
    ignored, and an empty table gives no rows.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.col(text_col).cast("binary").alias("text"),
        F.coalesce(train, F.lit(False)).alias("train"),
    )
    learnt = rows.filter("train").select("text")
    with ExitStack() as tables:
        with ExitStack() as levels:
            counts = levels.enter_context(temporary(count_words(learnt), "language_model"))
            n_tokens, n_distinct, n_once = counts.agg(
                F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)
            ).first()
            base_total, total = n_tokens + n_distinct + 1, n_tokens + n_once + 1
            chances = counts.filter("n > 1").select(F.col("run").alias("next"), (F.col("n") / total).alias("chance"))
            begin = docs.sparkSession.createDataFrame([(int(read_texts([b""])[0].view(np.int64)[0]),)], "run bigint")
            often = counts.filter(F.col("n") >= LEAST_COUNT).select("run").unionByName(begin)
            in_context = run_values(levels, learnt, read_texts, chances, often, DEPTH, n_tokens)
            alone = counts.select(
                "run",
                "n",
                F.log10(F.col("n") / total).alias("value"),
                F.lit(1).alias("known"),
                F.log10((F.col("n") + 1) / base_total).alias("base"),
            )
            values = alone.unionByName(in_context, allowMissingColumns=True).fillna(0, list(SUMS))
            values = tables.enter_context(temporary(values, "language_model"))
        # Rows of one run have one count, so they are all on the same side.
        frequent = F.col("n") * FREQUENT >= n_tokens
        found = values.filter(frequent).select("run", *SUMS).toArrow()
        common = summed(*(found[c].to_numpy() for c in ("run", *SUMS)))
        leading = run_filter(values.filter("leads").select("run"))
        scored = saved(_look_up(rows, common, leading, values.filter(~frequent), n_tokens), "language_model")
    unknown = F.col("n_tokens") - F.col("known")
    return scored.select(
        F.col("id").alias(id_col),
        F.col("n_tokens").cast("bigint").alias("n_tokens"),
        F.col("known").cast("bigint").alias("n_known"),
        F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + unknown * F.log10(F.lit(1 / base_total))).alias("base_score"),
        (F.col("value") + unknown * F.log10(F.lit((n_once + 1) / total))).alias("score"),
    )


def summed(runs: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs in order, and the sums of the columns for each."""
    keys, same = np.unique(runs.view(np.uint64), return_inverse=True)
    return keys, np.stack([np.bincount(same, column, len(keys)) for column in columns])


def find(keys: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``runs`` are among the sorted ``keys``, and the places of those."""
    if not len(keys):
        return np.zeros(len(runs), bool), np.zeros(0, np.int64)
    # In order, neighbours are found in the same part of memory.
    order, where = np.argsort(runs), np.empty(len(runs), np.int64)
    where[order] = np.searchsorted(keys[:-1], runs[order])
    known = keys[where] == runs
    return known, where[known]


def _look_up(
    rows: DataFrame, common: tuple[np.ndarray, np.ndarray], leading: np.ndarray, rare: DataFrame, symbols: int
) -> DataFrame:
    """(id, n_tokens, known, base, value) of every text, summed over its runs.

    Only words, contexts (in the filter ``leading``) and what follows these have
    values. Those of ``common`` runs are added where the text is read. The other runs of
    some texts at a time are dealt in packed form to the groups that hold their
    values. Each group sends back one sum for each text.
    """
    groups = symbols // LOOKED_UP + 8
    table = rows.sparkSession.sparkContext.broadcast((*common, leading, run_filter(rare.select("run"))))
    kind = dict(rows.dtypes)["id"]
    fields = f"texts bigint, ids array<{kind}>, owners binary, sums binary"

    def read(batch: pa.RecordBatch) -> dict[str, object]:
        keys, values, leading, held = table.value
        symbols, sizes = read_texts(batch.column(2).to_pylist())
        place, owner = places(sizes), np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
        sums, runs, others = np.zeros((len(SUMS), len(sizes))), symbols, []
        follows = np.ones(len(symbols), bool)
        for length in range(1, DEPTH + 2):
            leads = passes(leading, runs) if length <= DEPTH else np.zeros(len(runs), bool)
            at = np.flatnonzero((place >= length - 1) & (leads | follows))
            follows = np.concatenate([[False], leads[:-1]])
            known, where = find(keys, runs[at])
            for total, column in zip(sums, values):
                total += np.bincount(owner[at[known]], column[where], len(sizes))
            at = at[~known]
            at = at[passes(held, runs[at])]
            others.append((runs[at], owner[at]))
            runs = longer(runs, symbols)
        run, own = (np.concatenate(x) for x in zip(*others))
        group, run, own = packed(group_of(run, groups), run, own)
        texts = batch.column(0)[0].as_py()
        # Only the first row has the ids; the lists of the others are empty.
        ends = np.repeat([0, len(sizes)], [1, len(group) + 1]).astype(np.int32)
        return {
            "group": np.concatenate([[texts % groups], group]),
            "texts": np.full(len(group) + 1, texts),
            "ids": pa.ListArray.from_arrays(ends, batch.column(1)),
            "owners": pa.concat_arrays([pa.array([np.arange(len(sizes), dtype=np.uint16).tobytes()]), own]),
            "sums": pa.concat_arrays([pa.array([np.stack([sizes - 1, *sums]).tobytes()]), pa.nulls(len(group), pa.binary())]),
            "runs": pa.concat_arrays([pa.nulls(1, pa.binary()), run]),
        }

    def deal(batch: pa.RecordBatch) -> dict[str, object]:
        run, *values = (column.to_numpy() for column in batch.columns)
        run = run.view(np.uint64)
        group, place = packed(group_of(run, groups), np.arange(len(run)))
        places = [np.frombuffer(part, np.int64) for part in place.to_pylist()]
        values = np.stack(values)
        return {
            "group": group,
            "sums": pa.array([values[:, at].tobytes() for at in places], pa.binary()),
            "runs": pa.array([run[at].tobytes() for at in places], pa.binary()),
        }

    def answer(table: pa.Table) -> pa.Table:
        held = table.filter(pc.is_null(table["texts"]))
        values = [np.frombuffer(part, np.float64).reshape(len(SUMS), -1) for part in held["sums"].to_pylist()]
        keys, values = summed(unpacked(held["runs"]), *np.concatenate([np.zeros((len(SUMS), 0)), *values], axis=1))
        asked = table.filter(pc.is_valid(table["texts"]))
        owners, sums = asked["owners"].to_pylist(), asked["sums"].to_pylist()
        for k, runs in enumerate(asked["runs"]):
            if runs.is_valid:
                known, where = find(keys, np.frombuffer(runs.as_buffer(), np.uint64))
                own, same = np.unique(np.frombuffer(owners[k], np.uint16)[known], return_inverse=True)
                found = [np.bincount(same, column[where], len(own)) for column in values]
                owners[k], sums[k] = own.tobytes(), np.stack([np.zeros(len(own)), *found]).tobytes()
        columns = {"texts": asked["texts"], "ids": asked["ids"]}
        return pa.table(columns | {"owners": pa.array(owners, pa.binary()), "sums": pa.array(sums, pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        ids = pc.list_flatten(table["ids"])
        total = np.zeros((len(SUMS) + 1, len(ids)))
        for own, sums in zip(table["owners"].to_pylist(), table["sums"].to_pylist()):
            total[:, np.frombuffer(own, np.uint16)] += np.frombuffer(sums, np.float64).reshape(len(total), -1)
        return pa.table({"id": ids} | dict(zip(("n_tokens", *SUMS), total)))

    ship_package()
    asked = map_batches(rows, read, f"group bigint, {fields}, runs binary", ROWS // 2)
    held = map_batches(rare.select("run", *SUMS), deal, "group bigint, sums binary, runs binary")
    answers = map_groups(asked.unionByName(held, allowMissingColumns=True), "group", answer, fields)
    kinds = ", ".join(f"{c} double" for c in ("n_tokens", *SUMS))
    return map_groups(answers, "texts", add, f"id {kind}, {kinds}")
