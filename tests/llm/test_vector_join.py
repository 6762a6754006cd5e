import numpy as np

from ledgerlens.llm import vector_join
from ledgerlens.llm.vector_join import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, root string, row string, key string"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, "own", "own", "own") for i, v, label in rows], SCHEMA)


def by_hand(rows, least=0.93):
    sound = [
        k for k, (_, v, label) in enumerate(rows) if v is not None and label is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
    ]
    links, root = [0] * len(rows), list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for n, i in enumerate(sound):
        for j in sound[:n]:
            a, b = (np.array(rows[k][1], np.float32).astype(float) for k in (i, j))
            if rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    groups = {}
    for k, (i, _, _) in enumerate(rows):
        groups.setdefault(find(k), []).append(i)
    return sorted((i, links[k], min(groups[find(k)]), i == min(groups[find(k)])) for k, (i, _, _) in enumerate(rows))


def result(df):
    return sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in df.collect())


def vectors(seed, count, size=64, spread=0.3):
    """Loose and tight groups around some directions, so that many cosines lie near the limit."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, size))
    return [centres[rng.integers(12)] + spread * rng.random() * 2 * rng.standard_normal(size) for _ in range(count)]


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "LOT", 40)  # so that cells fill several lots
    rows = [(i, v, i % 3 if i % 50 else None) for i, v in enumerate(vectors(1, 500))]
    rows += [(500 + i, rows[7][1], 1) for i in range(30)]
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [1.0], [2.0], [-1.0], [1.0, 0.0], [1.0, -0.0]]
    rows += [(600 + i, v, 1) for i, v in enumerate(odd)] + [(7, rows[7][1], 1), (8, rows[9][1], 0)]
    df = similar_vectors(table(spark, rows))
    assert df.columns == ["vec_id", "embedding", "label", "root", "row", "key", "n_links", "component_id", "kept"]
    got, want = result(df), by_hand(rows)
    assert got == want
    assert sum(r[1] > 0 for r in want) > 100 and sum(r[1] == 0 for r in want) > 50


def test_empty_table_and_lone_vectors(spark):
    assert similar_vectors(table(spark, [])).count() == 0
    rows = [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (3, None, None)]
    assert result(similar_vectors(table(spark, rows))) == by_hand(rows)
