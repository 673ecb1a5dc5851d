"""Probabilistic suffix trees over sequences of any size, held as tables.

The chance of the next symbol is taken from the longest kept context, which is
smoothed with the next shorter one. A context is kept if it occurs often enough
and if it foretells symbols better than the shorter one, each occurrence being
judged by the others.

A sequence's log chance is that of its symbols without context plus a value for
each run of symbols in it that the tree holds. Symbols and runs are 64-bit hashes,
so that scoring is one join of a sequence's runs with the table of values.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.llm.text import map_batches, map_groups
from epipanel.session import ship_package, temporary

FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Each run sets one bit of a filter by each of these.
PROBES = (FACTOR, np.uint64(0xD6E8FEB86659FD93))
LEAST_COUNT = 10
# Least gain in log likelihood over the shorter context, in nats.
DIVERGENCE = 8.0
# Rows that are turned into symbols at a time.
ROWS = 1000
# Symbols whose runs are counted together in one task's memory.
GROUP = 1_000_000
PACKED = ("context", "short", "next", "n", "alone")
# Filters have eight to sixteen bits for each run, within these powers of two, and are made in 2 ** PARTS parts.
LEAST_BITS, MOST_BITS, PARTS = 16, 29, 6

# Symbols of all sequences in a row, and the length of each sequence. The first
# symbol of a sequence is a mark that only serves as context.
Reader = Callable[[list], tuple[np.ndarray, np.ndarray]]


def places(sizes: np.ndarray) -> np.ndarray:
    """Place of each symbol within its sequence."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def longer(runs: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Hashes of the runs ending at each symbol, from those one symbol shorter."""
    return np.concatenate([symbols[:1], runs[:-1] * FACTOR + symbols[1:]])


def alike(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal runs together, and where each distinct one starts in it."""
    order = np.argsort(runs)
    runs = runs[order]
    return order, np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]])[: len(runs)])


def packed(group: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct groups, and for each column its values in each group as bytes."""
    order = np.argsort(group, kind="stable")
    own, starts = np.unique(group[order], return_index=True)
    parts = ([part.tobytes() for part in np.split(column[order], starts[1:])][: len(own)] for column in columns)
    return own.astype(np.int64), *(pa.array(part, pa.binary()) for part in parts)


def unpacked(column: pa.ChunkedArray, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), kind)


def group_of(runs: np.ndarray, groups: int) -> np.ndarray:
    return ((runs * FACTOR >> np.uint64(32)) % np.uint64(groups)).astype(np.min_scalar_type(groups))


def _slots(runs: np.ndarray, probe: np.uint64, bits: int) -> np.ndarray:
    return (runs * probe) >> np.uint64(64 - bits)


def _joined(batch: pa.RecordBatch) -> np.ndarray:
    """Hashes of the runs in the first column, each longer by the symbols in the others."""
    columns = (column.to_numpy().view(np.uint64) for column in batch.columns)
    return reduce(lambda run, symbol: run * FACTOR + symbol, columns)


def run_filter(runs: DataFrame) -> np.ndarray:
    """Bits that are set for every run, and, by chance, for few others.

    The first column has runs, any others the symbols that follow them.
    """
    bits = min(max((8 * runs.count()).bit_length(), LEAST_BITS), MOST_BITS)
    part = bits - PARTS

    def slots(batch: pa.RecordBatch) -> dict[str, object]:
        joined = _joined(batch)
        found = np.unique(np.concatenate([_slots(joined, probe, bits) for probe in PROBES]))
        own, places = packed(found >> np.uint64(part), (found & np.uint64(2**part - 1)).astype(np.uint32))
        return {"part": own, "places": places}

    def fill(table: pa.Table) -> pa.Table:
        filled = np.zeros(2**part, bool)
        filled[unpacked(table["places"], np.uint32)] = True
        return pa.table({"part": table["part"][:1], "bits": [np.packbits(filled, bitorder="little").tobytes()]})

    ship_package()
    dealt = map_batches(runs, slots, "part bigint, places binary")
    table = np.zeros((2**PARTS, 2**part // 8), np.uint8)
    for row in map_groups(dealt, "part", fill, "part bigint, bits binary").collect():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def passes(bits: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which runs the filter may hold."""
    found = np.ones(len(runs), bool)
    for probe in PROBES:
        slots = _slots(runs[found], probe, len(bits).bit_length() + 2)
        found[found] = bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & np.uint8(1)
    return found


def _followers(sequences: DataFrame, read: Reader, length: int, contexts, repeated, symbols: int) -> DataFrame:
    """(context, short, next, n, kinds) for those of the ``contexts`` that have ``length`` symbols.

    Symbols that follow a context only once are summed up in rows without
    ``next``. Most runs are such. Those that are not among the ``repeated`` runs
    without their first symbol are known to be, and only counted; the others are
    dealt to groups by their hash in packed form, so that all copies of a run meet.
    """
    groups = symbols // GROUP + 8

    def deal(batch: pa.RecordBatch) -> dict[str, object]:
        symbols, sizes = read(batch.column(0).to_pylist())
        short, runs = np.zeros(len(symbols), np.uint64), symbols
        for _ in range(length - 1):
            short, runs = runs, longer(runs, symbols)
        at = np.flatnonzero((places(sizes)[1:] >= length) & passes(contexts.value, runs[:-1]))
        again = passes(repeated.value, short[at] * FACTOR + symbols[at + 1])
        alone, kinds = np.unique(runs[at[~again]], return_counts=True)
        at = at[again]
        keys = runs[at] * FACTOR + symbols[at + 1]
        order, starts = alike(keys)
        n = np.diff(starts, append=len(keys))
        keys, at = keys[order[starts]], at[order[starts]]
        nothing = np.zeros(len(alone), np.uint64)
        group = np.concatenate([group_of(keys, groups), group_of(alone, groups)])
        columns = ([runs[at], alone], [short[at], nothing], [symbols[at + 1], nothing], [n, kinds])
        alone = np.repeat([False, True], [len(at), len(alone)])
        columns = (np.concatenate(column).astype(np.uint64, copy=False) for column in columns)
        return dict(zip(("group", *PACKED), packed(group, *columns, alone)))

    def count(table: pa.Table) -> pa.Table:
        context, short, following, n = (unpacked(table[c]) for c in PACKED[:4])
        alone = unpacked(table["alone"], bool)
        at = np.flatnonzero(~alone)
        order, starts = alike(context[at] * FACTOR + following[at])
        first, sums = at[order[starts]], np.add.reduceat(n[at[order]], starts).astype(np.int64)
        more = first[sums > 1]
        once = np.concatenate([first[sums == 1], np.flatnonzero(alone)])
        order, starts = alike(context[once])
        single, kinds = context[once[order[starts]]], np.add.reduceat(n[once[order]], starts).astype(np.int64)
        rest = np.zeros(len(single), np.uint64)
        return pa.table(
            {
                "context": np.concatenate([context[more], single]).view(np.int64),
                "short": np.concatenate([short[more], rest]).view(np.int64),
                "next": pa.array(
                    np.concatenate([following[more], rest]).view(np.int64),
                    mask=np.arange(len(more) + len(single)) >= len(more),
                ),
                "n": np.concatenate([sums[sums > 1], kinds]),
                "kinds": np.concatenate([np.ones(len(more), np.int64), kinds]),
            }
        )

    ship_package()
    dealt = map_batches(sequences, deal, f"group bigint, {', '.join(f'{c} binary' for c in PACKED)}", ROWS)
    return map_groups(dealt, "group", count, "context bigint, short bigint, next bigint, n bigint, kinds bigint")


def _run_hashes(level: DataFrame) -> DataFrame:
    """(run, n, value) from (context, next, n, value)."""

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        runs = _joined(batch.select(["context", "next"]))
        return {"run": runs.view(np.int64), "n": batch.column(2), "value": batch.column(3)}

    return map_batches(level.select("context", "next", "n", "value"), work, "run bigint, n bigint, value double")


def _level(counted: DataFrame, shorter: DataFrame) -> DataFrame:
    """Chances of the symbols after each context, and the run values of those contexts that are kept."""
    own = Window.partitionBy("context")
    alone = F.col("next").isNull()
    runs = counted.filter(~alone).join(shorter, ["short", "next"]).unionByName(counted.filter(alone), allowMissingColumns=True)
    runs = runs.select(
        "context",
        "next",
        "n",
        "expected",
        F.sum("n").over(own).alias("total"),
        F.sum("kinds").over(own).alias("kinds"),
        F.coalesce(F.sum(F.when(alone, F.col("n"))).over(own), F.lit(0)).alias("once"),
    ).filter(F.col("total") >= LEAST_COUNT)
    # Each occurrence is judged by the counts without it.
    others = F.greatest(F.col("n") - 2, F.lit(0)) / F.col("expected") + F.col("kinds")
    gain = F.sum(F.when(~alone, F.col("n") * F.log(others / (F.col("total") - 1)))).over(own)
    left = F.when(F.col("once") > 0, F.col("once") * F.log(F.col("kinds") / (F.col("total") - 1))).otherwise(0.0)
    rest = F.col("kinds") / F.col("total")
    chance = (F.col("n") - 1) / F.col("total") + rest * F.col("expected")
    return runs.withColumn("kept", gain + left >= DIVERGENCE).filter(~alone).select(
        "context",
        "next",
        "n",
        "total",
        F.when(F.col("kept"), F.log10(rest)).alias("rest"),
        F.when(F.col("kept"), chance).otherwise(F.col("expected")).alias("chance"),
        F.when(F.col("kept"), F.log10(chance / F.col("expected") / rest)).alias("value"),
    )


def run_values(
    tables: ExitStack,
    sequences: DataFrame,
    read: Reader,
    chances: DataFrame,
    often: DataFrame,
    depth: int,
    symbols: int,
) -> DataFrame:
    """(run, n, value, leads) of a tree with contexts of up to ``depth`` symbols.

    ``sequences`` has one column, which ``read`` turns into symbols, ``symbols``
    of them in all. ``chances`` holds (next, chance) without context for symbols
    that occur more than once, ``often`` in ``run`` the symbols that occur at least
    ``LEAST_COUNT`` times: no other can be a context. A run may come in several
    rows, whose values add up. ``leads`` marks the kept contexts: every other row
    is for one of them and the symbol after it.
    The result can be read until ``tables`` closes.
    """
    context = sequences.sparkSession.sparkContext
    shorter = chances.select(F.lit(0).cast("bigint").alias("short"), "next", F.col("chance").alias("expected"))
    parts, repeated = [], chances.select("next")
    for length in range(1, depth + 1):
        filters = [context.broadcast(run_filter(runs)) for runs in (often, repeated)]
        followers = _followers(sequences, read, length, *filters, symbols)
        with temporary(followers, "suffix_tree") as counted:
            level = tables.enter_context(temporary(_level(counted, shorter), "suffix_tree"))
        held = level.filter("value is not null")
        parts.append(_run_hashes(held).withColumn("leads", F.lit(False)))
        rest = held.groupBy(F.col("context").alias("run"))
        parts.append(rest.agg(F.first("total").alias("n"), F.first("rest").alias("value"), F.lit(True).alias("leads")))
        shorter = level.select(F.col("context").alias("short"), "next", F.col("chance").alias("expected"))
        repeated = level.select("context", "next")
        often = level.filter(F.col("n") >= LEAST_COUNT).select("context", "next")
    return reduce(DataFrame.unionByName, parts)
