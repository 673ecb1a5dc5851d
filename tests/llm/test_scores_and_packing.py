import functools
import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epipanel.llm import language_model, packing, vector_search
from epipanel.llm.language_model import DEPTH, score_texts
from epipanel.llm.packing import TOKENIZER_FILE, WordTokens, pack_sequences
from epipanel.llm.sharding import balanced_shards
from epipanel.llm.suffix_tree import DIVERGENCE, LEAST_COUNT, passes, run_filter
from epipanel.llm.vector_search import top_k
from epipanel.session import shared_root

# Made-up texts: odd rows first.
ODD = [None, "", " \n ", "Ünïcode  don't 12.5 <|endoftext|> É\u0301\tx", "a" * 5000, "ABC abc\x0babc\x1cd", "日本語 テキスト, ok!"]
# Made-up texts whose words change when they are split, lower-cased or composed the wrong way.
ODD += ["a \x01 b\x01c \x01", "İ?! İSTANBUL.", "e\u0301, J\u030c. \u0915\u093c; a;\u0338", "x.,y's 's, 'S!", "<|ENDOFTEXT|>, <|endoftext|>."]


def made_texts(seed, n):
    rng = random.Random(seed)
    parts = ["ther", "ing", "on", "es", "and", "re"]
    word = lambda: "".join(rng.choices(parts, k=rng.randint(1, 3)))
    return ODD + [" ".join(word() for _ in range(rng.randint(1, 400))) + "." for _ in range(n)]


def test_scores_match_counts_and_beat_them_on_held_out_texts(spark):
    rows = list(enumerate(made_texts(1, 150))) + [(3, ODD[3])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, word int")
    got = score_texts(docs, train=F.col("doc_id") % 3 != 0).collect()
    assert len(got) == len(rows)
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for i, t in rows if i % 3 for w in tokens(t))
    total = sum(counts.values())
    texts = dict(rows)
    for r in got:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held = [r for r in got if r.doc_id % 3 == 0 and r.doc_id >= len(ODD)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_texts(docs.limit(0), train=F.lit(True)).count() == 0


def test_word_order_counts_and_contexts_are_kept_at_any_corpus_size(spark):
    # Made-up sentences: each noun is followed by its own verb, so that order tells fluent from shuffled.
    rng = random.Random(7)
    pairs = [(f"noun{k}", f"verb{k}") for k in range(40)]
    fluent = lambda: [word for pair in rng.choices(pairs, k=50) for word in pair]
    texts = [fluent() for _ in range(80)]
    texts += [rng.sample(text, len(text)) for text in texts[:20]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, train=F.col("doc_id").between(20, 79)).collect()}
    assert all(got[i].score > got[80 + i].score + 50 for i in range(20))
    assert all(math.isclose(got[i].base_score, got[80 + i].base_score) for i in range(20))
    # A rare phrase is learnt however much other text there is: 15 of 200,000 words here.
    filler = [" ".join(rng.choices("abcdefgh", k=2000)) for _ in range(100)]
    phrase = ["left right"] * 15 + ["right left"]
    rows = list(enumerate([*filler, *phrase]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(docs, train=F.col("doc_id") < 115).collect()}
    assert got[100] > got[115] + 3


def test_scores_equal_those_of_a_tree_built_by_hand(spark):
    # Made-up texts in which most words repeat the one three before, and each has a word of its own.
    rng = random.Random(11)
    texts = []
    for _ in range(120):
        text = rng.choices("abcd", k=3)
        for _ in range(60):
            text.append(text[-3] if rng.random() < 0.8 else rng.choice("abcd"))
        texts.append(" ".join([*text, f"once{rng.random()}"]))
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(docs, train=F.col("doc_id") % 4 > 0).collect()}

    rows = {i: ["<s>", *(t or "").split(), "</s>"] for i, t in enumerate([*texts, None])}
    learnt = [row for i, row in rows.items() if i % 4]
    alone = Counter(w for row in learnt for w in row[1:])
    once = sum(n == 1 for n in alone.values())
    total = sum(alone.values()) + once + 1
    after = {}
    for row in learnt:
        for at in range(1, len(row)):
            for length in range(1, min(DEPTH, at) + 1):
                after.setdefault(tuple(row[at - length : at]), Counter())[row[at]] += 1

    def chance(context, word):
        if not context:
            return alone.get(word, once + 1) / total
        shorter, seen = chance(context[1:], word), after.get(context, {})
        if not kept(context):
            return shorter
        n = sum(seen.values())
        return (max(seen[word] - 1, 0) + len(seen) * shorter) / n

    @functools.cache
    def kept(context):
        seen = after.get(context, {})
        if (n := sum(seen.values())) < LEAST_COUNT or max(seen.values()) < 2:
            return False
        ratio = lambda word: (max(seen[word] - 2, 0) / chance(context[1:], word) + len(seen)) / (n - 1)
        return sum(k * math.log(ratio(word)) for word, k in seen.items()) >= DIVERGENCE

    assert sum(map(kept, after)) > 20 and any(kept(c) for c in after if len(c) == DEPTH)
    for i, row in rows.items():
        own = sum(math.log10(chance(tuple(row[max(at - DEPTH, 0) : at]), row[at])) for at in range(1, len(row)))
        assert math.isclose(got[i], own, rel_tol=1e-9)


def test_rare_runs_are_looked_up_in_groups_and_only_the_scores_are_left(spark, monkeypatch):
    folder = Path(f"{shared_root(spark).removeprefix('file:')}/epipanel/language_model")
    docs = spark.createDataFrame(list(enumerate(made_texts(5, 1100))), "doc_id long, text string").coalesce(1)
    scores = lambda: {r.doc_id: r for r in score_texts(docs, train=F.col("doc_id") % 3 != 0).collect()}
    before = set(folder.glob("*"))
    common = scores()
    assert len(set(folder.glob("*")) - before) == 1
    # No run counts as frequent now, so that all values come from the groups.
    monkeypatch.setattr(language_model, "FREQUENT", 0)
    for i, r in scores().items():
        assert (r.n_tokens, r.n_known) == (common[i].n_tokens, common[i].n_known)
        assert math.isclose(r.base_score, common[i].base_score) and math.isclose(r.score, common[i].score)


def test_filters_pass_every_run_that_they_hold_and_few_others(spark):
    # What passes is sent to other tasks and held there, so strays cost memory and disk.
    runs = np.random.default_rng(3).integers(0, 2**63, 120_000)
    bits = run_filter(spark.createDataFrame([(run,) for run in runs[:60_000].tolist()], "run bigint"))
    passed = passes(bits, runs.view(np.uint64))
    assert passed[:60_000].all() and passed[60_000:].mean() < 0.06


def test_sequences_hold_every_token_once(spark):
    texts = made_texts(2, 60)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    pieces = pack_sequences(docs.repartition(3), length=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(p.doc_tokens == len(ids) and len(p.ids) == 4 * p.length for p in own)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    places = sorted((p.sequence_id * 256 + p.offset, p.length) for p in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
    assert pack_sequences(docs.limit(0)).count() == 0


def test_words_of_earlier_texts_are_not_tokenized_again(monkeypatch):
    spec = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")
    words, seen = WordTokens(spec), []
    encode = words._encode
    words._encode = lambda items: seen.extend(items) or encode(items)
    texts = [pa.array(t) for t in (["Red fish, 12 ships", None, "red***"], ["ships red*** Red 12", ""], ["12 new fish, don't", "é red"])]
    got = []
    for k, some in enumerate(texts):
        seen.clear()
        got.append([x.tolist() for x in words.encode(some, 1)])
        assert bool(seen) == (k != 1)
    assert got == [[x.tolist() for x in WordTokens(spec).encode(some, 1)] for some in texts]
    monkeypatch.setattr(packing, "KEPT_BYTES", 0)
    assert got == [[x.tolist() for x in words.encode(some, 1)] for some in texts]


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = made_texts(3, 300) + ["a copy that is repeated"] * 30
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item int")
    got = balanced_shards(docs, 7).collect()
    assert len(got) == len(texts)
    sizes, shard_of, slots = Counter(), {}, {}
    for r in got:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        assert shard_of.setdefault(text, r.shard) == r.shard
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) <= 0.01 * max(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert balanced_shards(docs.limit(0), 7).count() == 0


def test_best_products_equal_those_of_comparing_every_pair(spark):
    rng = random.Random(5)
    vectors = {i: [rng.choice([0, 0, 1, -2, 300]) for _ in range(rng.choice([0, 3, 8]))] for i in range(200)}
    vectors |= {i: vectors[0] for i in range(200, 220)}
    df = spark.createDataFrame([*vectors.items(), (None, [1]), (500, None)], "id long, weights array<long>")
    got = top_k(df.filter("id % 10 = 0"), df, 5).collect()
    for query in range(0, 220, 10):
        product = lambda i: sum(a * b for a, b in zip(vectors[query], vectors[i]))
        wanted = sorted((-product(i), i) for i in vectors if i != query)[:5]
        own = sorted((r.rank, -r.score, r.id) for r in got if r.query_id == query)
        assert own == [(k + 1, *w) for k, w in enumerate(wanted)]
    assert len(got) == 22 * 5
    assert top_k(df.limit(0), df, 5).count() == 0


def test_best_products_are_found_across_blocks_and_slices(spark, monkeypatch):
    for name, size in {"BLOCK": 40, "QUERY_BLOCK": 8, "SLICE": 7, "QUERY_SLICE": 3}.items():
        monkeypatch.setattr(vector_search, name, size)
    rng = random.Random(6)
    for largest in (90, 2**20):
        vectors = np.array([[rng.randint(-largest, largest) for _ in range(6)] for _ in range(150)] * 2)
        df = spark.createDataFrame(list(enumerate(vectors.tolist())), "id long, weights array<long>")
        got = {(r.query_id, r.rank): (r.id, r.score) for r in top_k(df.filter("id % 10 = 0"), df, 5).collect()}
        wanted = {}
        for query in range(0, 300, 10):
            scores = (vectors @ vectors[query]).tolist()
            best = sorted((-score, i) for i, score in enumerate(scores) if i != query)[:5]
            wanted |= {(query, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)}
        assert got == wanted
