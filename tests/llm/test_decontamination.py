import random
from itertools import combinations

from epipanel.llm.decontamination import benchmark_overlaps

WORDS = [a + b for a in "bcdfghklmnprst" for b in ("a", "eo", "in", "ur", "ost", "ea", "yl")]


def test_finds_passages_with_changed_words_and_leaves_others(spark):
    rng = random.Random(3)
    text = lambda n: rng.choices(WORDS, k=n)
    items = [text(n) for n in (14, 20, 35, 60, 8, 700)]
    docs, wanted = [], set()
    for k, item in enumerate(items):
        for start in (0, 50):
            changed = [w if j % 7 != 3 else "changed" for j, w in enumerate(item)]
            docs.append(" ".join(text(start) + changed).upper())
            wanted.add((len(docs) - 1, k))
        docs.append(" ".join(text(40) + item[:5] + text(40)))
    docs.append("\n".join(text(100) + items[5][300:315] + text(9)))
    wanted.add((len(docs) - 1, 5))
    docs += [None, "", " ", " ".join(text(20_000))]
    rows = [(i, t, "x") for i, t in enumerate(docs)] + [(0, docs[0], "x")]
    bench = [(k, " ".join(i), 1) for k, i in enumerate(items)] + [(0, " ".join(items[0]), 1), (99, None, 1), (98, "", 1)]
    got = benchmark_overlaps(
        spark.createDataFrame(rows, "doc_id long, text string, item string"),
        spark.createDataFrame(bench, "item_id long, text string, seed int"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in got} == wanted
    assert len(got) == len(wanted)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c d e f g h")], "item_id long, text string")
    assert benchmark_overlaps(docs, bench).count() == 1
    assert benchmark_overlaps(docs.limit(0), bench).count() == 0
    assert benchmark_overlaps(docs, bench.limit(0)).count() == 0


def test_finds_a_lone_passage_with_any_three_words_changed(spark):
    passage = WORDS[:13]
    docs = [
        (k, " ".join("changed" if j in changed else word for j, word in enumerate(passage)))
        for k, changed in enumerate(combinations(range(13), 3))
    ]
    bench = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert len(found) == len(docs) == 286 and {r.matched_words for r in found} == {10}
