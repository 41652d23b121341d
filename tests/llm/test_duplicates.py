import random

import numpy as np

from dailycast.llm.lattice import linked_vectors
from dailycast.llm.neighbours import nearest_neighbours
from dailycast.llm.ngram_join import near_duplicates
from dailycast.llm.passages import remove_repeated_passages


def _words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randrange(500)) for _ in range(n)]


def _by_hand(rows, window):
    seen, out = set(), {}
    for i, text in sorted(rows):
        words = (text or "").split()
        keep = [True] * len(words)
        for j in range(len(words) - window + 1):
            run = tuple(words[j : j + window])
            if run in seen:
                keep[j : j + window] = [False] * window
            seen.add(run)
        out[i] = (len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k))
    return out


def test_repeated_passages_match_a_plain_search(spark):
    rng = random.Random(4)
    shared = _words(rng, 60)
    rows = [(i, "\n".join([" ".join(_words(rng, rng.randrange(40))), " ".join(shared[rng.randrange(20) :]), "x " * rng.randrange(30)])) for i in range(60)]
    rows += [(100, rows[3][1]), (101, ""), (102, None), (103, "  \t"), (104, "same " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "doc_id as key", "1 as n_words")
    for size in (8 << 20, 2_000):  # a tiny bucket has windows of crowded minimisers dealt out singly
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs.repartition(3), bucket_bytes=size).collect()}
        assert got == _by_hand(rows, 20)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_near_duplicates_match_exact_similarities(spark):
    rng = random.Random(5)
    base = _words(rng, 150)
    rows = []
    for i in range(80):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(150)] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(200 + i, " ".join(_words(rng, 50))) for i in range(30)] + [(300, "one two"), (301, "one two"), (302, "one three"), (303, ""), (304, None), (305, "")]
    sets = {}
    for i, text in rows:
        w = (text or "").split()
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    links = {i: sum(j != i and bool(a & b) and len(a & b) >= 0.8 * len(a | b) for j, b in sets.items()) for i, a in sets.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as node")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.n_links for i, r in got.items()} == links
    assert {got[i].class_id for i in range(80) if links[i]} == {min(i for i in range(80) if links[i])}
    assert [got[i].class_id for i in (300, 301, 302, 303, 305)] == [300, 300, 302, 303, 305]
    assert near_duplicates(docs.limit(0)).count() == 0


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_linked_vectors_match_all_cosines(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(60, 32))
    near = x[:40] / np.linalg.norm(x[:40], axis=1, keepdims=True) + rng.normal(size=(40, 32)) * 0.045
    all_of = np.vstack([x, near])
    labels = [i % 3 for i in range(60)] + [i % 3 for i in range(40)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [None] + [1.0] * 31, 1), (904, all_of[0].tolist(), None), (905, [1.0, 2.0], 0)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(all_of, labels))] + odd
    unit = all_of / np.linalg.norm(all_of, axis=1, keepdims=True)
    want = ((unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels)).sum(axis=1) - 1
    got = {r.vec_id: r for r in linked_vectors(_vectors(spark, rows)).collect()}
    found = np.array([got[i].n_links for i in range(100)])
    assert (found <= want).all() and found.sum() >= 0.95 * want.sum() > 0
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _, _ in odd)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_nearest_neighbours_of_few_vectors_are_exact(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(150, 8)).round(1)
    x[100:140] = x[100]  # ties go to the smaller id
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(900, None, 0), (1000, [0.0] * 8, 0)]
    vectors = _vectors(spark, rows)
    got = nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0")).collect()
    for q in (0, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(150), distance)) if i != q][:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r[1] for r in own] == want and np.allclose([r[2] for r in own], distance[want], atol=0)
    assert {r.query_id for r in got} == {0, 100}


def test_learned_partitions_find_nine_of_ten_neighbours(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(4000, 16))
    vectors = _vectors(spark, [(i, v.tolist(), 0) for i, v in enumerate(x)])
    got = nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), max_sample=1500).collect()
    hits = 0
    for q in range(0, 4000, 100):
        distance = ((x - x[q]) ** 2).sum(axis=1)
        hits += len({r.vec_id for r in got if r.query_id == q} & set(np.argsort(distance)[1:11].tolist()))
    assert hits >= 0.9 * 400


def test_vectors_of_each_length_are_searched_on_their_own(spark):
    x = np.random.default_rng(9).normal(size=(60, 8))
    rows = [(i, v.tolist()[: 8 if i > 2 else 5], 0) for i, v in enumerate(x)]  # the first three are cut short for the test
    vectors = _vectors(spark, rows)
    got = nearest_neighbours(vectors, vectors.filter("vec_id in (0, 30)")).collect()
    distance = ((x[3:] - x[30]) ** 2).sum(axis=1)
    assert {r.vec_id for r in got if r.query_id == 0} == {1, 2}
    assert {r.vec_id for r in got if r.query_id == 30} == set((np.argsort(distance)[1:11] + 3).tolist())
