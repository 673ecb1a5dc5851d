import random

from epipanel.llm.components import connected_components
from epipanel.llm.near_duplicates import near_duplicates

VOCABULARY = [a + b for a in "bcdfghklmnprst" for b in ("a", "eo", "in", "ur", "ost")]


def shingles(text, size):
    items = (text or "").encode().lower().split()
    size = min(size, len(items)) or 1
    return {tuple(items[k : k + size]) for k in range(len(items) - size + 1)} if items else set()


def groups(rows, size, percent):
    """Smallest reachable id per row, by comparing every pair."""
    root = {i: i for i, _ in rows}
    sets = {i: shingles(t, size) for i, t in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in root:
        for j in root:
            if i < j and sets[i] and sets[j]:
                common = len(sets[i] & sets[j])
                if 100 * common >= percent * len(sets[i] | sets[j]):
                    a, b = sorted((top(i), top(j)))
                    root[b] = a
    return {i: top(i) for i in root}


def made_rows(seed):
    """Random texts, copies of them with some words changed, and odd rows (all made up)."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(VOCABULARY, k=rng.choice([3, 20, 60, 200]))) for _ in range(40)]
    hub = rng.choices(VOCABULARY, k=120)
    for share in [0.0, 0.02, 0.03, 0.04, 0.05, 0.08] * 20:
        items = list(rng.choice([hub, rng.choice(texts).split()]))
        texts.append(" ".join(rng.choice(VOCABULARY) if rng.random() < share else w for w in items))
    texts += [None, "", " \n\t ", "Word", "word", "WORD  ", "a b", "A\tB", "é x", "É x", texts[5] * 40]
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


def test_groups_equal_those_of_comparing_every_pair(spark):
    rows = made_rows(1)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, node int")
    got = near_duplicates(docs, shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == groups(rows, 2, 80)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t, 2)) for i, t in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d"), (3, None)]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 1, True),
        (1, 1, True),
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
    ]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_a_long_path_is_one_component(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, 90), (90, 100), (7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {k: 0 for k in range(51)} | {90: 90, 100: 90}
    assert len(got) == 53
