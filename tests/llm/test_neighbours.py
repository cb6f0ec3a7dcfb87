import numpy as np
import pytest

from marginkit.llm.neighbours import build_index, embedding_neighbours, nearest


def by_brute_force(rows, asked, k):
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    out = {}
    for q in asked:
        if q in usable:
            own = [(-float(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
            out[q] = [(i, -s) for s, i in sorted(own)[:k]]
    return out


@pytest.mark.parametrize("limits", [{}, {"shard_rows": 90}])
def test_small_tables_are_searched_exactly(spark, limits):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=6) * (1 + i % 4)).tolist()) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(60)]  # a crowd of equal vectors
    rows += [(300, None), (301, []), (302, [0.0] * 6), (303, [1.0, None] * 3), (304, [float("nan")] * 6), (305, [1.0, 2.0]), (306, [2.0, 1.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, size int").repartition(3)
    asked = [0, 3, 20, 210, 300, 302, 303, 305]
    found = nearest(build_index(table, **limits), table.where(table.vec_id.isin(asked)), beam=250, block_rows=3).collect()
    wanted = by_brute_force(rows, asked, 20)
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == wanted.keys()
    for q in wanted:
        assert [i for i, _ in got[q]] == [i for i, _ in wanted[q]]
        assert np.allclose([s for _, s in got[q]], [s for _, s in wanted[q]])


def test_recall_on_stored_embeddings(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    wanted = by_brute_force(rows, [i for i, _ in rows if i % 20 == 0], 20)
    found = {}
    for r in embedding_neighbours(spark, folder).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert np.mean([len(found[q] & {i for i, _ in own}) / 20 for q, own in wanted.items()]) > 0.95


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(build_index(none), none).count() == 0


def test_more_neighbours_than_the_index_keeps_copies_are_refused(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(60)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="at most 20"):
        nearest(build_index(table), table, neighbours=50)
    found = nearest(build_index(table, copies=51), table.where("vec_id = 0"), neighbours=50).collect()
    assert sorted(r.vec_id for r in found) == list(range(1, 51))
