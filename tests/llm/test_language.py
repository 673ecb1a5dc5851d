import random

from pyspark.sql import functions as F

from epipanel.llm.language import identify_language

# Made-up syllables per language.
SYLLABLES = {"aa": ["the", "ing", "er", "on"], "bb": ["sch", "ung", "ein", "ß"], "cc": ["ción", "os", "ado", "que"]}


def made(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, made(rng, lang, rng.randint(5, 80)), lang) for i, lang in enumerate(list(SYLLABLES) * 100)]
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 34 !", "bb"), (1003, made(rng, "bb", 30_000), None), (5, "the", "aa"), (1004, "½ ² 7", "aa")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("id", F.lit(0))
    got = identify_language(docs, train=F.col("doc_id") % 4 != 2).collect()
    assert len(got) == len(rows) + len(odd)
    found = {r.doc_id: r for r in got}
    held = [(i, lang) for i, _, lang in rows if i % 4 == 2]
    assert sum(found[i].lang_pred == lang for i, lang in held) >= 0.98 * len(held)
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003, 1004)] == ["und", "und", "und", "bb", "und"]
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify_language(docs, train=F.lit(True)).collect()] == ["und"]
    assert identify_language(docs.limit(0), train=F.lit(True)).count() == 0
