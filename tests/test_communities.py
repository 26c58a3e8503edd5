"""Influence and shared authors on made-up comments."""

import numpy as np
import pytest

from larkspur.plans import communities

SCHEMA = "name string, parent_id string, author string, subreddit string"


def exact_influence(authors, links):
    """PageRank from the linear equations, the weight of authors without links spread over all."""
    n = len(authors)
    step = np.zeros((n, n))
    for a, name in enumerate(authors):
        targets = [authors.index(t) for s, t in links if s == name]
        step[targets or range(n), a] = 1 / (len(targets) or n)
    return np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))


def test_influence_solves_the_equations(spark):
    rng = np.random.default_rng(3)
    names = [f"a{i}" for i in range(12)] + ["[deleted]", None]
    wrote = [names[i] for i in rng.integers(0, len(names), 80)]
    rows = [(f"t1_{i}", f"t1_{rng.integers(0, i)}" if i % 5 else "t3_post", a, "x") for i, a in enumerate(wrote)]
    rows += [(f"t1_x{i}", "t1_3", "a0", None) for i in range(30)] + [("t1_z", None, "quiet", "x")]
    comments = spark.createDataFrame(rows + rows[:9], SCHEMA)
    author = {name: a for name, _, a, _ in rows}
    known = sorted({a for a in author.values() if a not in (None, "[deleted]")})
    links = {(a, author.get(p)) for _, p, a, _ in rows if a in known and author.get(p) in known and author.get(p) != a}
    found = {r.author: r for r in communities.reply_influence(comments).collect()}
    assert sorted(found) == known
    for name, exact in zip(known, exact_influence(known, links), strict=True):
        row = found[name]
        assert row.influence == pytest.approx(exact, rel=1e-4)
        assert (row.links_in, row.links_out) == (sum(t == name for _, t in links), sum(s == name for s, _ in links))
    assert sum(r.influence for r in found.values()) == pytest.approx(1)


@pytest.mark.parametrize("block", [2, 500])
def test_overlap_pairs_each_community_once(spark, block):
    busy = [("n", None, "busy", f"c{i}") for i in range(9)]
    rows = busy + [("n", None, "b", "c1"), ("n", None, "b", "c3"), ("n", None, "[deleted]", "c1"), ("n", None, None, "c2"), ("n", None, "b", None)]
    found = communities.community_overlap(spark.createDataFrame(rows + rows, SCHEMA), block).collect()
    assert len(found) == 36
    pairs = {(r.community_a, r.community_b): (r.authors_a, r.authors_b, r.shared_authors, r.jaccard) for r in found}
    assert pairs["c1", "c3"] == (2, 2, 2, 1.0) and pairs["c0", "c1"] == (1, 2, 1, 0.5)


def test_no_comments(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert communities.reply_influence(none).count() == communities.community_overlap(none).count() == 0


def test_discussions_follow_chains_of_any_length(spark):
    """A long chain with side replies, a loop with a tail, a comment on itself, and odd parents."""
    rng = np.random.default_rng(8)
    parent = {f"c{i}": f"c{i - 1}" if i else "post" for i in range(70)}
    parent |= {f"r{i}": f"c{rng.integers(0, 70)}" for i in range(40)}
    parent |= {"l0": "l2", "l1": "l0", "l2": "l1", "tail": "l1", "self": "self", "lost": None, "below": "lost"}
    rows = [(name, up, "a", "x") for name, up in parent.items()]
    rows += rows[:20] + [("c5", "zzz", "a", "x"), (None, "c3", "a", "x")]
    found = {r.name: (r.root, r.depth, r.replies) for r in communities.discussion_trees(spark.createDataFrame(rows, SCHEMA)).collect()}

    def chain(name):
        seen = [name]
        while parent[seen[-1]] in parent:
            seen.append(parent[seen[-1]])
            if len(seen) > len(parent):
                return None
        return seen

    chains = {name: chain(name) for name in parent}
    for name, above in chains.items():
        replies = sum(name in other[1:] for other in chains.values() if other)
        assert found.pop(name) == ((parent[above[-1]], len(above), replies) if above else (None, None, None))
    assert not found


def test_retention_counts_an_author_after_a_pause(spark):
    at = {"jan": "1325376000", "jan_end": "1328054399", "mar": "1330560000", "next_jan": "1356998400"}
    rows = [("a", at["jan"]), ("a", at["next_jan"]), ("b", at["jan_end"]), ("b", at["mar"]), ("c", at["mar"]), ("c", "soon"), ("d", None), ("[deleted]", at["jan"])]
    comments = spark.createDataFrame(rows + rows, "author string, created_utc string")
    found = sorted((str(r.cohort), r.month_number, r.authors, r.active_authors, r.share) for r in communities.author_retention(comments).collect())
    assert found == [("2012-01-01", 0, 2, 2, 1.0), ("2012-01-01", 2, 2, 1, 0.5), ("2012-01-01", 12, 2, 1, 0.5), ("2012-03-01", 0, 1, 1, 1.0)]
