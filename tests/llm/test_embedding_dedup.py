import numpy as np

from salesmart.llm.embedding_dedup import MultiIndex, near_duplicate_vectors


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    vectors = np.concatenate([centres + rng.normal(scale=s, size=centres.shape) for s in (0, 0.05, 0.2, 0.35)])
    labels = [int(i) for i in rng.integers(0, 2, len(vectors))]
    rows = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [None] + [1.0] * 15, 0), (1003, vectors[0].tolist(), None),
           (1004, [float("nan")] * 16, 0), (1005, [float("inf")] + [1.0] * 15, 1)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), 0.93).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.95 * linked.sum() > 0
    group = np.arange(len(rows))
    for _ in rows:
        group = np.where(linked, group[None, :], len(rows)).min(1, initial=len(rows)).clip(max=group)
    assert np.mean([got[i].component_id == group[i] for i in range(len(rows))]) > 0.95
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in odd)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_copies_do_not_lower_the_visits():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(400, 16))
    vectors = np.concatenate([centres, centres + rng.normal(scale=0.25, size=centres.shape)])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    alone = MultiIndex.fit(vectors, 0.93, 0.999).visits
    assert MultiIndex.fit(np.concatenate([vectors, np.repeat(vectors[:1], 800, axis=0)]), 0.93, 0.999).visits == alone > 2
