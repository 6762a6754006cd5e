import hashlib
import math
import random

from ledgerlens.llm.vector_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, row string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, None, "own", "own") for i, v in vectors], SCHEMA)


def by_hand(vectors, clusters=8, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:clusters]]

    def assign():
        gaps = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres] for _, v in kept]
        return [(min(range(len(g)), key=lambda k: (g[k], k)), min(g)) for g in gaps]

    for _ in range(rounds):
        at = [k for k, _ in assign()]
        for k in set(at):
            own = [v for (_, v), j in zip(kept, at) if j == k]
            centres[k] = [sum(column) // len(own) for column in zip(*own)]
    at = assign()
    inertia = [sum(d for j, d in at if j == k) for k in range(len(centres))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, k, d, inertia[k], sum(inertia), digest[k]) for (i, _), (k, d) in zip(kept, at))


def result(df):
    return sorted((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) for r in df.collect())


def test_matches_brute_force(spark):
    rng = random.Random(2)
    # Eighths are exact in single precision, and few values make many ties.
    vectors = [(i, [rng.randrange(-3, 4) / 8 for _ in range(64)]) for i in range(300)]
    vectors += [(300 + i, [0.0] * 64) for i in range(20)] + [(5, [0.125] * 64), (7, vectors[7][1])]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64]
    vectors += [(400 + i, v) for i, v in enumerate(odd)]
    df = cluster_vectors(table(spark, vectors))
    assert df.columns == ["vec_id", "embedding", "label", "row", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert result(df) == by_hand(vectors)


def test_large_components_stay_exact(spark):
    vectors = [(i, [float(2 ** (i % 18))] + [float(i % 5)] * 63) for i in range(40)]
    assert result(cluster_vectors(table(spark, vectors))) == by_hand(vectors)


def test_few_or_no_vectors(spark):
    vectors = [(1, [0.5] * 64), (2, [0.25] * 64)]
    assert result(cluster_vectors(table(spark, vectors))) == by_hand(vectors)
    assert cluster_vectors(table(spark, [])).count() == 0
