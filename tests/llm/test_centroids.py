from hashlib import sha256

import numpy as np

from dailycast.llm import centroids


def by_hand(rows: list[tuple], k: int, size: int, rounds: int, scale: float, seed: int) -> dict:
    """Number, squared distance and centroid of each vector that takes part."""
    kept = [(i, [int(np.floor(scale * x)) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and np.isfinite(x) and abs(scale * x) < 2**26 for x in v)]
    middle = [v for _, v in sorted((x for x in kept if x[0] is not None), key=lambda x: (sha256(f"{seed}:{x[0]}".encode()).hexdigest(), x[1]))[:k]]

    def nearest() -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middle)) for _, v in kept]

    for _ in range(rounds):
        choice = [c for _, c in nearest()]
        for c in set(choice):
            own = [v for (_, v), x in zip(kept, choice) if x == c]
            middle[c] = [sum(column) // len(own) for column in zip(*own)]
    far = nearest()
    return sorted(((i, c, d, sum(x for x, y in far if y == c), sum(x for x, _ in far), middle[c]) for (i, _), (d, c) in zip(kept, far)), key=str)


def test_clusters_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(centroids, "SLICE", 3)
    monkeypatch.setattr(centroids, "ENTRIES", 50)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=8) + 3 * (i % 4)).tolist()) for i in range(90)]
    rows += [(3, rows[3][1])] * 20 + [(None, rows[5][1]), (200, None), (201, []), (202, [1.0] * 7), (203, [1.0] * 7 + [None])]
    rows += [(204, [1.0] * 7 + [float("nan")]), (205, [1.0] * 7 + [float("inf")]), (206, [1e30] * 8), (207, [0.0] * 8), (208, [-2.0] * 8)]
    table = spark.createDataFrame(rows, "id long, vector array<double>").repartition(3)
    got = centroids.cluster(table, k=6, dimensions=8, rounds=3, scale=16.0, seed=2).collect()
    assert sorted((tuple(r) for r in got), key=str) == by_hand(rows, 6, 8, 3, 16.0, 2)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [5.0, 5.0])], "id long, vector array<float>")
    assert sorted(r.distance for r in centroids.cluster(table, k=5, dimensions=2, rounds=2).collect()) == [0, 0]
    assert centroids.cluster(table.limit(0), k=5, dimensions=2, rounds=2).count() == 0
