"""Jobs over who writes where, and who answers whom, in the community comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.plans.comments import read_comments
from larkspur.session import written

REMOVED = "[deleted]"
DAMPING = 0.85
# Influence may be off by this share of its value.
INFLUENCE_ERROR = 5e-5
STEPS_PER_TABLE = 5
# Communities of one author are paired in blocks of about this many.
COMMUNITY_BLOCK = 500


def by_known_authors(comments: DataFrame) -> DataFrame:
    """Comments whose author is known: neither missing nor a removed account."""
    return comments.where(F.col("author").isNotNull() & (F.col("author") != REMOVED))


# ---------------------------------------------------------------- influence


def reply_links(comments: DataFrame) -> DataFrame:
    """Each pair (author, answered) of different authors where the first answered a comment of the second."""
    known = by_known_authors(comments)
    wrote = known.select("name", F.col("author").alias("answered")).distinct()
    answers = known.select(F.col("parent_id").alias("name"), "author").distinct()
    return answers.join(wrote, "name").where("author != answered").select("author", "answered").distinct()


def page_rank(nodes: DataFrame, links: DataFrame, damping: float = DAMPING, error: float = INFLUENCE_ERROR) -> DataFrame:
    """PageRank of every node, within a share ``error`` of the exact value.

    ``nodes`` has one column, node; ``links`` has source and target, each pair
    once. A node without links passes its rank to all nodes alike. That adds
    the same amount to every node, so the ranks are in proportion to the
    solution of weight = 1 + damping * (shares of the linking nodes' weights),
    which needs no sum over all nodes at each step.

    The weights are built up by what each step still adds. If no node gains
    more than e in a step, all later steps together add at most a share e to
    any node, which tells when to stop. A node with very many links is no
    hot spot: links are joined by source, where adaptive execution splits a
    skewed key, and shares are summed by target before they are shuffled.
    """
    out = links.groupBy("source").agg((damping / F.count(F.lit(1))).alias("share"))
    shares = written(links.join(out, "source").select("source", "target", "share"), "link-shares")
    start = nodes.select("node", F.lit(1.0).alias("weight"), F.lit(1.0).alias("gain"))
    state = written(start, "weights")
    while (state.agg(F.max("gain")).first()[0] or 0.0) > error:
        gains = [state.where("gain > 0").select("node", "gain")]
        for _ in range(STEPS_PER_TABLE):
            passed = shares.join(gains[-1], F.col("source") == F.col("node"))
            gains.append(passed.groupBy(F.col("target").alias("node")).agg(F.sum(F.col("share") * F.col("gain")).alias("gain")))
        parts = state.select("node", "weight", F.lit(0.0).alias("gain"))
        for gain in gains[1:-1]:
            parts = parts.union(gain.select("node", "gain", F.lit(0.0)))
        parts = parts.union(gains[-1].select("node", "gain", "gain"))
        state = written(parts.groupBy("node").agg(F.sum("weight").alias("weight"), F.sum("gain").alias("gain")), "weights")
    total = state.agg(F.sum("weight").alias("total"))
    return state.crossJoin(F.broadcast(total)).select("node", (F.col("weight") / F.col("total")).alias("rank"))


def reply_influence(comments: DataFrame) -> DataFrame:
    """Every author's influence: the PageRank of the graph of who answers whom.

    Repeated answers make one link, and answers to oneself none. ``links_in``
    and ``links_out`` count the authors who answered this one and whom this
    one answered.
    """
    links = written(reply_links(comments), "reply-links")
    authors = by_known_authors(comments).select(F.col("author").alias("node")).distinct()
    ranks = page_rank(authors, links.select(F.col("author").alias("source"), F.col("answered").alias("target")))
    count = lambda of, name: links.groupBy(F.col(of).alias("node")).agg(F.count(F.lit(1)).alias(name))
    joined = ranks.join(count("answered", "links_in"), "node", "left").join(count("author", "links_out"), "node", "left")
    return joined.select(
        F.col("node").alias("author"),
        F.coalesce("links_in", F.lit(0)).alias("links_in"),
        F.coalesce("links_out", F.lit(0)).alias("links_out"),
        F.col("rank").alias("influence"),
    )


def reply_influence_query(spark: SparkSession, folder: str) -> DataFrame:
    return reply_influence(read_comments(spark, folder))


# ---------------------------------------------------------------- shared authors


def memberships(comments: DataFrame) -> DataFrame:
    """Each author once for every community where they wrote."""
    return by_known_authors(comments).where(F.col("subreddit").isNotNull()).select("author", F.col("subreddit").alias("community")).distinct()


def community_overlap(comments: DataFrame, block: int = COMMUNITY_BLOCK) -> DataFrame:
    """Every pair of communities that share authors, with their number and Jaccard similarity.

    An author's communities are cut into blocks, and each pair of blocks is
    joined on its own, so an account that writes everywhere is spread over
    tasks. Pairs are counted before they are shuffled.
    """
    member = written(memberships(comments), "memberships")
    blocks = member.groupBy("author").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("community"), F.col("blocks")).cast("int")
    dealt = member.join(blocks.where("blocks > 0"), "author").select("author", "community", own.alias("own"), "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("author", F.col("community").alias("community_a"), F.col("own").alias("a"), other.alias("b"))
    right = dealt.select("author", F.col("community").alias("community_b"), F.col("own").alias("b"), other.alias("a"))
    shared = (
        left.join(right, ["author", "a", "b"])
        .where("community_a < community_b")
        .groupBy("community_a", "community_b")
        .agg(F.count(F.lit(1)).alias("shared_authors"))
    )
    sizes = member.groupBy("community").agg(F.count(F.lit(1)).alias("authors"))
    size = lambda side: sizes.select(F.col("community").alias(f"community_{side}"), F.col("authors").alias(f"authors_{side}"))
    both = F.col("authors_a") + F.col("authors_b") - F.col("shared_authors")
    return (
        shared.join(size("a"), "community_a")
        .join(size("b"), "community_b")
        .select("community_a", "community_b", "authors_a", "authors_b", "shared_authors", (F.col("shared_authors") / both).alias("jaccard"))
    )


COMMUNITY_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT author, subreddit FROM comments WHERE author <> '[deleted]' AND subreddit IS NOT NULL),
n AS (SELECT subreddit, count(*)::BIGINT AS authors FROM m GROUP BY subreddit),
s AS (SELECT a.subreddit AS community_a, b.subreddit AS community_b, count(*)::BIGINT AS shared_authors
      FROM m a JOIN m b ON a.author = b.author AND a.subreddit < b.subreddit GROUP BY ALL)
SELECT community_a, community_b, x.authors AS authors_a, y.authors AS authors_b, shared_authors,
       shared_authors / (x.authors + y.authors - shared_authors) AS jaccard
FROM s JOIN n x ON x.subreddit = community_a JOIN n y ON y.subreddit = community_b
"""


def community_overlap_query(spark: SparkSession, folder: str) -> DataFrame:
    return community_overlap(read_comments(spark, folder))


# ---------------------------------------------------------------- recommendations


def community_recommendations(comments: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` communities for each author to try, ranked by how far they share authors with the author's own.

    A community's score is the sum of its Jaccard similarities with the
    author's communities; sums equal to twelve decimals go by name. Authors who write in the same communities get the
    same advice, so scores are worked out once for each set of communities.
    """
    overlap = written(community_overlap(comments).select("community_a", "community_b", "jaccard"), "overlap")
    similar = overlap.toDF("community", "subreddit", "jaccard").unionByName(overlap.toDF("subreddit", "community", "jaccard"))
    authors = memberships(comments).groupBy("author").agg(F.array_sort(F.collect_set("community")).alias("own"))
    authors = written(authors, "authors")
    sets = written(authors.groupBy("own").agg(F.min("author").alias("first_author")), "community-sets")
    member = sets.select("first_author", F.explode("own").alias("community"))
    scores = member.join(similar, "community").groupBy("first_author", "subreddit").agg(F.sum("jaccard").alias("score"))
    new = scores.join(member.withColumnRenamed("community", "subreddit"), ["first_author", "subreddit"], "leftanti")
    order = Window.partitionBy("first_author").orderBy(F.round("score", 12).desc(), "subreddit")
    best = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return authors.join(best.join(sets, "first_author"), "own").select("author", "rank", "subreddit", "score")


COMMUNITY_RECOMMENDATIONS_SQL = f"""
WITH o AS ({COMMUNITY_OVERLAP_SQL}),
s AS (SELECT community_a AS own, community_b AS subreddit, jaccard FROM o UNION ALL SELECT community_b, community_a, jaccard FROM o),
m AS (SELECT DISTINCT author, subreddit AS own FROM comments WHERE author <> '[deleted]' AND subreddit IS NOT NULL),
r AS (SELECT author, subreddit, sum(jaccard) AS score FROM m JOIN s USING (own) GROUP BY author, subreddit),
n AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.author = r.author AND m.own = r.subreddit))
SELECT author, row_number() OVER (PARTITION BY author ORDER BY round(score, 12) DESC, subreddit)::INT AS rank, subreddit, score
FROM n QUALIFY rank <= 5
"""


def community_recommendations_query(spark: SparkSession, folder: str) -> DataFrame:
    return community_recommendations(read_comments(spark, folder))


# ---------------------------------------------------------------- authors who stay


def author_retention(comments: DataFrame) -> DataFrame:
    """For the authors who began in each month, how many still write one, two and more months later.

    Months are calendar months in UTC. An author counts in every month with a
    comment, also after a pause. Comments without a whole number as their time
    are left out.
    """
    created = F.timestamp_seconds(F.col("created_utc").try_cast("long"))
    month = F.year("created") * 12 + F.month("created") - 1
    active = by_known_authors(comments).select("author", created.alias("created")).where(F.col("created").isNotNull())
    # An author's set holds a number for each month, however much they write.
    authors = active.select("author", month.alias("month")).groupBy("author").agg(F.min("month").alias("began"), F.collect_set("month").alias("months"))
    counted = authors.select("began", F.explode("months").alias("month")).groupBy("began", "month").agg(F.count(F.lit(1)).alias("active_authors"))
    size = F.max(F.when(F.col("month") == F.col("began"), F.col("active_authors"))).over(Window.partitionBy("began"))
    return counted.select(
        F.make_date(F.floor(F.col("began") / 12).cast("int"), F.col("began") % 12 + 1, F.lit(1)).alias("cohort"),
        (F.col("month") - F.col("began")).cast("int").alias("month_number"),
        size.alias("authors"),
        "active_authors",
        (F.col("active_authors") / size).alias("share"),
    )


AUTHOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT author, date_trunc('month', make_timestamp(TRY_CAST(created_utc AS BIGINT) * 1000000))::DATE AS month
           FROM comments WHERE author <> '[deleted]' AND TRY_CAST(created_utc AS BIGINT) IS NOT NULL),
c AS (SELECT author, month, min(month) OVER (PARTITION BY author) AS cohort FROM a),
n AS (SELECT cohort, count(DISTINCT author)::BIGINT AS authors FROM c GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INT AS month_number, authors, count(*)::BIGINT AS active_authors, count(*) / authors AS share
FROM c JOIN n USING (cohort) GROUP BY cohort, month, authors
"""


def author_retention_query(spark: SparkSession, folder: str) -> DataFrame:
    return author_retention(read_comments(spark, folder))


# ---------------------------------------------------------------- discussions


def discussion_trees(comments: DataFrame) -> DataFrame:
    """Where each comment's chain of replies starts, how deep it lies and how many replies follow below it.

    The root is the first parent that is no comment of the table. Comments in
    a loop of parents, or below one, have null root, depth and replies. A
    comment whose parent is missing starts a discussion with a null root.

    Each step doubles the distance that every comment looks up its chain, so a
    chain of a million replies takes twenty steps. ``replies`` then holds all
    comments below that are nearer than the distance. The search ends when a
    step reaches no further root: what is left runs in loops.
    """
    named = comments.where(F.col("name").isNotNull()).groupBy("name").agg(F.min("parent_id").alias("parent"))
    named = written(named, "parents")
    known = named.select(F.col("name").alias("parent"), F.lit(True).alias("known"))
    above = F.when(F.col("known"), F.col("parent"))
    start = named.join(known, "parent", "left").select(
        "name", above.alias("above"), F.when(F.col("known").isNull(), F.col("parent")).alias("root"), F.lit(1).cast("long").alias("depth"), F.lit(0).cast("long").alias("replies")
    )
    state, left = written(start, "discussions"), None
    while (climbing := state.where("above IS NOT NULL").count()) not in (0, left):
        left = climbing
        reached = state.select(F.col("name").alias("above"), F.struct("above", "root", "depth").alias("next"))
        moved = state.where("above IS NOT NULL").join(reached, "above").select("name", "next.above", "next.root", (F.col("depth") + F.col("next.depth")).alias("depth"), "replies")
        below = state.where("above IS NOT NULL").groupBy(F.col("above").alias("name")).agg(F.sum(F.col("replies") + 1).alias("more"))
        joined = state.where("above IS NULL").unionByName(moved).join(below, "name", "left")
        state = written(joined.select("name", "above", "root", "depth", (F.col("replies") + F.coalesce("more", F.lit(0))).alias("replies")), "discussions")
    ended = lambda name: F.when(F.col("above").isNull(), F.col(name)).alias(name)
    return state.select("name", ended("root"), ended("depth"), ended("replies"))


DISCUSSION_TREES_SQL = """
WITH RECURSIVE p AS (SELECT name, min(parent_id) AS parent FROM comments WHERE name IS NOT NULL GROUP BY name),
d AS (SELECT name, parent, parent AS root, 1::BIGINT AS depth FROM p WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.name = p.parent)
      UNION ALL SELECT p.name, p.parent, root, depth + 1 FROM p JOIN d ON p.parent = d.name),
a AS (SELECT name, parent FROM d UNION ALL SELECT a.name, p.parent FROM a JOIN p ON p.name = a.parent),
r AS (SELECT parent AS name, count(*)::BIGINT AS replies FROM a GROUP BY parent)
SELECT p.name, root, depth, CASE WHEN depth IS NOT NULL THEN coalesce(replies, 0) END AS replies
FROM p LEFT JOIN d USING (name) LEFT JOIN r USING (name)
"""


def discussion_trees_query(spark: SparkSession, folder: str) -> DataFrame:
    return discussion_trees(read_comments(spark, folder))
