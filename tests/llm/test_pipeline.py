import random

import corpus_pipeline

# Made-up documents and benchmark item.
WORDS = [a + b for a in ("ther", "ing", "on", "st", "re", "and") for b in ("ea", "is", "th", "er", "ou")]


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(7)
    some = lambda n: " ".join(rng.choices(WORDS, k=n))
    item = some(30)
    texts = [some(80) for _ in range(40)]
    texts += [texts[0], texts[1] + " more", "12 34", None, f"{some(20)} {item} {some(20)}", f"{some(30)} a@b.org {some(9)}"]
    rows = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name == "personal_data":
            assert "<EMAIL>" in docs.filter("doc_id = 45").first().text
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    everything = set(range(len(texts)))
    assert kept == [everything - {42, 43}, everything - {40, 41, 42, 43}, *[everything - {40, 41, 42, 43, 44}] * 3]
