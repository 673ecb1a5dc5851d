"""How filters for texts interact: what each removes, in every order of applying them.

The filters, by letter, fail a text that

* A: has under 50 words,
* B: has fewer than 65 distinct words per 100 words,
* C: has more than 5 capitals A to Z per 100 characters,
* D: holds any of ``#$%&*|``,
* E: equals the text of a document with a smaller id.

Words are counted in a sparse document-term matrix of the whole table: a row's
sum is the document's number of words, its nonzero entries are the distinct
ones.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.term_matrix import term_matrix
from epipanel.llm.text import map_batches
from epipanel.session import saved

FILTERS = "ABCDE"


def _failures(docs: DataFrame) -> DataFrame:
    """(id, part, digest, failed) per document; ``failed`` has a bit for each filter but the last."""
    text = F.coalesce("text", F.lit(""))
    traits = F.struct(
        "id",
        "part",
        F.sha2(text, 256).alias("digest"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text)).alias("capitals"),
        text.rlike("[#$%&*|]").alias("symbols"),
    )
    _, matrix = term_matrix(docs.select("text", traits.alias("traits")), "traits")

    def judge(batch: pa.RecordBatch) -> dict[str, object]:
        documents = batch.column(0).flatten()
        sizes, distinct = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for starts, counts in zip(batch.column(1), batch.column(2)):
            bounds = starts.values.to_numpy()
            upto = np.concatenate([[0], np.cumsum(counts.values.to_numpy(zero_copy_only=False), dtype=np.int64)])
            sizes.append(np.diff(upto[bounds]))
            distinct.append(np.diff(bounds))
        n, different = np.concatenate(sizes), np.concatenate(distinct)
        capitals, symbols = (documents.field(at).to_numpy(zero_copy_only=False).astype(int) for at in (3, 4))
        failed = (n < 50) | (100 * different < 65 * n) * 2 | capitals * 4 | symbols * 8
        names = ("id", "part", "digest")
        return {**{name: documents.field(at) for at, name in enumerate(names)}, "failed": failed.astype(np.int32)}

    kind = dict(docs.dtypes)["id"]
    schema = f"id {kind}, part string, digest string, failed int"
    return map_batches(matrix.select("rows", "starts", "counts"), judge, schema, rows=1)


def audit_filters(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """Apply the five filters to whole texts in all 120 orders and count what each removes.

    ``labels`` holds ``id_col``, ``quality`` and ``toxic``; a document without
    a label is neither good nor toxic, and one with several is each that any
    of them says. Returns one row per part, order and step of the order, zeros
    included:

    * ``kept``: documents left after the step; ``removed``: removed by it.
    * ``redundant``: failing its filter, but removed by an earlier one.
    * ``unique_fails``: failing its filter and no other.
    * ``good_lost``, ``toxic_lost``: removed by it with ``quality`` or ``toxic`` 1.
    * ``shapley``: what its filter removes, summed over all orders.

    A null text counts as empty and a null part as the part ``''``. Every row
    counts, repeated ones too. A document without an id is no copy of another,
    and no other is a copy of it. No documents give no rows. Other columns are
    ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
    )
    failures = saved(_failures(rows), "filter_failures")

    # A copy is a document other than the first of its text. Ids are spread evenly, unlike texts,
    # so a text with very many copies is no burden to a single task.
    firsts = failures.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    says = [F.bool_or(F.col(c) == 1).alias(c) for c in ("quality", "toxic")]
    label = labels.select(F.col(id_col).alias("id"), "quality", "toxic").groupBy("id").agg(*says)
    known = failures.join(firsts, ["id", "digest"], "left").join(label, "id", "left")
    copied = F.col("id").isNotNull() & F.col("first").isNull()
    cells = known.groupBy("part", F.col("failed").bitwiseOR(F.when(copied, 16).otherwise(0)).alias("failed")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("quality").alias("good"), F.count_if("toxic").alias("toxic")
    )

    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = (
        cells.groupBy("part")
        .agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
        .select("*", F.explode(orders).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
        .withColumn("bit", F.expr(f"shiftleft(1, instr('{FILTERS}', substr(filter_order, step, 1)) - 1)"))
        .withColumn(
            "earlier",
            F.expr(f"""aggregate(filter(sequence(1, {len(FILTERS)}), i -> i < step), 0,
                (m, i) -> m | shiftleft(1, instr('{FILTERS}', substr(filter_order, i, 1)) - 1))"""),
        )
    )
    total = lambda amount, which: F.expr(f"aggregate(cells, 0L, (n, c) -> n + IF({which}, {amount}, 0L))")
    fails, removed = "c.failed & bit != 0", "c.failed & bit != 0 AND c.failed & earlier = 0"
    return steps.select(
        "part",
        "filter_order",
        "step",
        total("c.n", "c.failed & (earlier | bit) = 0").alias("kept"),
        total("c.n", removed).alias("removed"),
        total("c.n", f"{fails} AND c.failed & earlier != 0").alias("redundant"),
        total("c.n", "c.failed = bit").alias("unique_fails"),
        total("c.good", removed).alias("good_lost"),
        total("c.toxic", removed).alias("toxic_lost"),
        # Of all orders, a document's failing filters come first equally often.
        total(f"c.n * {len(list(permutations(FILTERS)))} div bit_count(c.failed)", fails).alias("shapley"),
    )
