import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from epipanel.llm import queries
from epipanel.llm.filter_audit import audit_filters
from epipanel.llm.quality_rules import Rule, apply_rules
from epipanel.llm.term_matrix import term_matrix
from epipanel.llm.whitening import whiten

WORD = re.compile("[^\x20\x09-\x0d]+")
# Texts made up to sit on the bounds of the rules and filters.
TEXTS = [
    None,
    "",
    " \n\t\r\n ",
    "one two three one two three one two three four",
    " ".join(f"w{i}" for i in range(49)),
    " ".join(f"w{i}" for i in range(50)),
    " ".join(f"w{i % 65}" for i in range(100)),
    " ".join(f"w{i % 64}" for i in range(100)),
    "A" + "b" * 19,
    "AB" + "b" * 18,
    "ÄÖ #tag | pipe joined",
    "same line\nsame line\n\nsame line\r\nother",
    "the cat and the dog " * 30,
    "A long one. " * 40_000,
    "A long one. " * 40_000,
    "",
]


def measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_measures_equal_a_plain_count(spark, sf001):
    texts = [*TEXTS, *(row["text"] for row in spark.read.parquet(f"{sf001}/documents.parquet").collect())]
    docs = spark.createDataFrame([(i, text, True) for i, text in enumerate(texts)], "doc_id int, text string, kept boolean")
    rows = {row["doc_id"]: row for row in apply_rules(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = tuple(rows[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert found == measured(text), (i, found)


def test_rules_name_what_is_out_of_bounds(spark):
    text = "the river runs past the old mill and on to the sea\n" * 2
    docs = spark.createDataFrame([(1, text), (1, text), (None, None)], "id bigint, body string")
    rules = (Rule("n_words", least=24), Rule("duplicate_line_ratio", most=0.4), Rule("symbol_ratio", most=0))
    rows = apply_rules(docs, rules, id_col="id", text_col="body").collect()
    assert [(r["id"], r["failed"], r["kept"]) for r in rows] == [
        (1, ["duplicate_line_ratio"], False),
        (1, ["duplicate_line_ratio"], False),
        (None, ["n_words"], False),
    ]
    assert apply_rules(docs.limit(0), id_col="id", text_col="body").count() == 0


def test_rules_keep_good_documents(spark, sf01):
    judged = queries.document_quality(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    share = F.avg(F.col("kept").cast("int"))
    long_enough = judged.filter("NOT base_failed").join(labels, "doc_id")
    kept = {row["quality"]: row["share"] for row in long_enough.groupBy("quality").agg(share.alias("share")).collect()}
    assert kept[1] > 0.98 and kept.get(0, 0) < 0.02


def test_term_matrix_holds_every_word(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").repartition(3)
    dictionary, matrix = term_matrix(docs.withColumn("row", F.struct("id")), "row")
    words = {row["number"]: bytes(row["word"]).decode() for row in dictionary.collect()}
    assert len(set(words.values())) == len(words)
    found = {}
    for shard in matrix.collect():
        for i, row in enumerate(shard["rows"]):
            part = slice(shard["starts"][i], shard["starts"][i + 1])
            found[row["id"]] = dict(zip((words[c] for c in shard["columns"][part]), shard["counts"][part]))
    assert found == {i: Counter(WORD.findall(text or "")) for i, text in enumerate(TEXTS)}


def audited(docs: list[tuple], labels: dict[int, tuple[int, int]]) -> dict:
    failing = []
    for doc_id, text, part in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        fails += "E" * any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t, _ in docs)
        failing.append((part or "", fails, *labels.get(doc_id, (0, 0))))
    result = {}
    for part in {f[0] for f in failing}:
        mine = [f[1:] for f in failing if f[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [f for f in left if letter in f[0]]
                left = [f for f in left if letter not in f[0]]
                result[part, order, step] = [
                    len(left),
                    len(gone),
                    sum(letter in f[0] for f in mine) - len(gone),
                    sum(f[0] == letter for f in mine),
                    sum(f[1] == 1 for f in gone),
                    sum(f[2] == 1 for f in gone),
                ]
        for letter in "ABCDE":
            steps = [k for k in result if k[0] == part and k[1][k[2] - 1] == letter]
            total = sum(result[k][1] for k in steps)
            for k in steps:
                result[k].append(total)
    return result


def test_audit_equals_filters_applied_one_by_one(spark):
    docs = [(i, text, ("a", "b", None, "")[i % 4]) for i, text in enumerate(TEXTS)]
    docs += [(3, TEXTS[3], "a"), (3, TEXTS[3], "a"), (None, TEXTS[3], "a"), (None, None, "b")]
    labels = {0: (1, 0), 3: (1, 1), 5: (0, 1), 14: (1, 0), 99: (1, 1)}
    # The extra columns carry names that the audit uses itself.
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id int, text string, source string, failed int, id string")
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id int, quality int, toxic int")
    rows = audit_filters(table, known).collect()
    found = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in rows}
    assert len(rows) == len(found) and found == audited(docs, labels)
    assert audit_filters(table.limit(0), known).count() == 0


@pytest.mark.parametrize("scale", [1, 10**7])
def test_whitening_equals_numpy(spark, scale):
    draw = np.random.default_rng(5)
    x = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) * 40).astype(int) * scale + 1_000_000
    table = np.vstack([x, np.repeat(x[:1], 200, axis=0)])
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(table)], "id bigint, x array<bigint>, n int")
    rows = whiten(vectors.repartition(5), 4).orderBy("id", "component").collect()

    distinct = np.unique(x, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    strongest = np.argsort(-values)[:4]
    white = (table - mean) @ directions[:, strongest] / np.sqrt(values[strongest])
    found = np.array([row["whitened"] for row in rows]).reshape(-1, 4)
    assert np.allclose(np.abs(found), np.abs(white), atol=1e-6)
    assert np.allclose([row["explained"] for row in rows[:4]], values[strongest] / values.sum())
    assert max(row["identity_error"] for row in rows) < 1e-9 and {row["n"] for row in rows} == {n}
    totals = [int(v) for v in distinct.sum(axis=0)]
    exact = [sum((n * int(a) - s) ** 2 for a, s in zip(v, totals)) for v in table]
    assert [row["deviation"] for row in rows[::4]] == [d if d < 2**63 else None for d in exact]


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [5, 7]), (1, [5, 7]), (None, [5, 7])], "id bigint, x array<bigint>")
    rows = whiten(same, 16).collect()
    assert len(rows) == 6 and {(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in rows} == {(1, 0, None, None)}
    line = spark.createDataFrame([(1, [5, 7]), (2, [6, 8]), (3, [9, 11])], "id bigint, x array<bigint>")
    rows = whiten(line, 16).orderBy("id", "component").collect()
    assert [r["whitened"] is None for r in rows] == [False, True] * 3 and rows[0]["identity_error"] < 1e-9
    assert whiten(same.limit(0), 16).count() == 0


def test_vectors_with_odd_components_are_left_out(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    vectors = [[0.5, 1.0], [0.25, -1.0], [1.5, 0.3], None, [None, 1.0], [nan, 1.0], [1.0, -inf]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = queries.whitened_vectors(spark, str(tmp_path)).collect()
    assert {r["vec_id"] for r in rows} == {0, 1, 2} and {r["n"] for r in rows} == {3}
