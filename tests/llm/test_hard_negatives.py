"""Hard negatives against scores of all pairs."""

import numpy as np
import pytest

from larkspur.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, shard string"


def plain(rows):
    """Negatives of anchors divisible by 10, from all scores; rows are (id, label, whole numbers)."""
    found = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(np.dot(vector, other)), i, own) for i, own, other in rows)
        for positive, i, _ in [r for r in scored if r[2] == label and r[1] != anchor][:5]:
            near = [(-s, n) for s, n, own in scored if own != label and 80 * -positive <= 100 * -s <= 100 * -positive][:5]
            found += [(anchor, i, rank + 1, n, -positive, s) for rank, (s, n) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("shard_rows", [64, 8192])
def test_negatives_equal_those_from_all_scores(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(3, 9))
    vectors = [(i, int(rng.integers(3)), centres[i % 3] + rng.normal(size=9) / 3) for i in range(300)]
    vectors += [(i, i % 3, vectors[0][2]) for i in range(300, 360)]  # one vector many times
    odd = [(990, None, [1.0] * 9), (1000, 1, None), (1010, 1, [1.0, None]), (1020, 1, [float("nan")] * 9), (1030, 1, [float("inf")])]
    rows = [(i, label, v.tolist(), "x") for i, label, v in vectors] + [(*r, None) for r in odd]
    frame = spark.createDataFrame(rows + rows[:5], SCHEMA)
    found = hard_negatives.mine_hard_negatives(hard_negatives.whole_numbers(frame), anchor_every=10)
    wanted = plain([(i, label, np.floor(256 * v).astype(int)) for i, label, v in vectors])
    assert sorted(map(tuple, found.collect())) == wanted and wanted


def test_every_cell_is_visited_by_falling_bound():
    rng = np.random.default_rng(1)
    rows = rng.integers(-200, 200, (3000, 7)).astype(float)
    index = hard_negatives.MultiIndex(np.arange(3000), np.zeros(3000, int), rows)
    vector = rows[5]
    seen, left = [], index.rows @ vector
    for part, bound in index.visit(vector):
        seen += part.tolist()
        rest = np.delete(left, seen)
        assert not len(rest) or rest.max() <= bound
    assert sorted(seen) == list(range(3000))


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(hard_negatives.whole_numbers(none)).count() == 0
    one = spark.createDataFrame([(0, 1, [1.0], "x"), (1, 1, [], "x")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(hard_negatives.whole_numbers(one)).count() == 0
