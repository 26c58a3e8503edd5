"""Hard negatives for contrastive training, found with an inverted multi-index.

For an anchor and one of its positives, a hard negative is a row of another
label that scores nearly as high as the positive. Rows are dealt into shards,
and every shard indexes its own rows: vectors are cut into halves, each half
has a codebook, and a pair of codewords forms a cell. No row of a cell scores
more than the sum of its two half-score bounds, which count in how far the
rows of a codeword lie from it. A heap visits the cells from the highest bound
down and stops when no cell left can change the answer, so answers are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.tables import saved

#: Larger shards move fewer copies of the anchors; smaller ones spread the search over more tasks.
SHARD_ROWS = 8192
CODEWORDS = 16
FITTING_STEPS = 5
#: Cells are scored together until they hold so many rows.
ROWS_AT_ONCE = 512
ANY_SCORE = 1 << 62


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy()
    found = np.zeros((len(sizes), max(int(sizes.max(initial=0)), width or 0)))
    found[np.arange(found.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return found[:, :width]


class Half:
    """One half of all vectors: codewords, the code of each row and how far the rows of a codeword lie from it."""

    def __init__(self, rows: np.ndarray) -> None:
        self.words = rows[np.random.default_rng(7).permutation(len(rows))[:CODEWORDS]]
        for _ in range(FITTING_STEPS):
            self.code = self._nearest(rows)
            used = np.unique(self.code)
            self.words = np.stack([rows[self.code == k].mean(0) for k in used])
        self.code = self._nearest(rows)
        self.radius = np.zeros(len(self.words))
        np.maximum.at(self.radius, self.code, np.linalg.norm(rows - self.words[self.code], axis=1))

    def _nearest(self, rows: np.ndarray) -> np.ndarray:
        return ((self.words**2).sum(1) - 2 * rows @ self.words.T).argmin(1)

    def bounds(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes by the most that their rows can add to a score, highest first, and these bounds."""
        most = self.words @ vector + self.radius * np.linalg.norm(vector)
        order = np.argsort(-most)
        return order, most[order]


class MultiIndex:
    """The rows of one shard, by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        self.width = rows.shape[1]
        middle = self.width // 2
        self.halves = Half(rows[:, :middle]), Half(rows[:, middle:])
        cell = self.halves[0].code * CODEWORDS + self.halves[1].code
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        self.starts = np.searchsorted(cell[order], np.arange(CODEWORDS**2 + 1))

    def visit(self, vector: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Rows by cell from the highest bound down, each time with the most that a later row can score."""
        middle = self.width // 2
        (a, most_a), (b, most_b) = self.halves[0].bounds(vector[:middle]), self.halves[1].bounds(vector[middle:])
        heap, held, size = [(-most_a[0] - most_b[0], 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            # Every cell but the first enters the heap once, after one that has a bound as high.
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-most_a[i + 1] - most_b[0], i + 1, 0))
            if j + 1 < len(b):
                heapq.heappush(heap, (-most_a[i] - most_b[j + 1], i, j + 1))
            cell = a[i] * CODEWORDS + b[j]
            held.append(np.arange(self.starts[cell], self.starts[cell + 1]))
            size += len(held[-1])
            if size >= ROWS_AT_ONCE or not heap:
                # Scores are whole numbers, so rounding cannot lift one over the bound.
                yield np.concatenate(held), 0.01 - heap[0][0] if heap else -np.inf
                held, size = [], 0

    def best(self, anchor: int, label: int, alike: bool, vector: np.ndarray, windows: list[tuple[int, int]], most: int) -> list[np.ndarray]:
        """For each window of scores, its first rows as (score, id): of the anchor's label, or of all others."""
        found = [np.empty((2, 0), np.int64)] * len(windows)
        for rows, bound in self.visit(vector):
            rows = rows[(self.labels[rows] == label) == alike]
            rows = rows[self.ids[rows] != anchor]
            scores, ids = (self.rows[rows] @ vector).astype(np.int64), self.ids[rows]
            certain = True
            for w, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                if inside.any():
                    both = np.concatenate((found[w], np.stack((scores[inside], ids[inside]))), axis=1)
                    found[w] = both[:, np.lexsort((both[1], -both[0]))[:most]]
                full = found[w].shape[1] == most
                certain &= bound < (found[w][0, -1] if full else low)
            if certain:
                break
        return found


def _searched(points: DataFrame, shards: int, asked: DataFrame, alike: bool, most: int) -> DataFrame:
    """The first rows of every anchor and window: anchor_id, positive_id, positive_score, vec_id and score.

    An anchor goes to every shard, behind the shard's rows, and the answers of
    the shards are put together.
    """

    def answer(index: MultiIndex, part: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        columns = [part.column(c).to_pylist() for c in ("vec_id", "label", "windows")]
        for vector, anchor, label, windows in zip(matrix(part.column("vector"), index.width), *columns, strict=True):
            bests = index.best(anchor, label, alike, vector, [(w["low"], w["high"]) for w in windows], most)
            for w, (scores, ids) in zip(windows, bests, strict=True):
                found += [(anchor, w["id"], w["score"], i, s) for s, i in zip(scores.tolist(), ids.tolist(), strict=True)]
        columns = list(zip(*found, strict=True)) or [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows, index = None, [], None
        for batch in batches:
            here, asks = batch.column("shard").to_numpy(), batch.column("windows").is_valid().to_numpy(False)
            cuts = np.flatnonzero((np.diff(here) != 0) | (np.diff(asks) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                part = batch.slice(start, end - start)
                if not len(part):
                    continue
                if here[start] != shard:
                    shard, rows, index = here[start], [], None
                if not asks[start]:
                    rows.append(part)
                elif rows:
                    if index is None:
                        table = pa.Table.from_batches(rows).combine_chunks()
                        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
                        index = MultiIndex(ids, labels, matrix(table["vector"].combine_chunks()))
                    yield answer(index, part)

    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
    placed = points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    asking = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    rows = placed.unionByName(asking, True).repartition(shards, "shard").sortWithinPartitions("shard", F.col("windows").isNotNull())
    answers = rows.mapInArrow(search, ", ".join(f"{n} long" for n in names))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Vectors with each component times ``scale``, rounded down; rows with a null or a non-finite component are left out."""
    number = F.transform("vector", lambda x: x.cast("double"))
    odd = F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(~odd).withColumn("vector", F.transform(number, lambda x: F.floor(x * scale)))


def mine_hard_negatives(
    vectors: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100
) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``vectors`` has vec_id, label and vector, a list of whole numbers; other
    columns are ignored. Anchors are the rows whose vec_id is divisible by
    ``anchor_every``. A score is the inner product with the anchor, exact
    below 2**53; equal scores go by the smaller vec_id. An anchor's positives
    are the first rows of its label. A positive's negatives are the first rows
    of other labels that score between ``least_percent`` and ``most_percent``
    of it. Fewer are returned where there are no more. Rows with a null in any
    column take no part. Of rows with the same vec_id, the one with the
    smallest label and vector counts. Shorter vectors end in zeros.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.
    """
    full = vectors.select("vec_id", "label", "vector").dropna()
    one = full.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
    points = saved(one.select(F.col("vec_id").cast("long").alias("vec_id"), "row.*"), "points")
    shards = max(1, -(-points.count() // SHARD_ROWS))
    anchors = points.filter(F.col("vec_id") % anchor_every == 0)

    window = lambda id_, score, low, high: F.struct(*[F.lit(c).cast("long").alias(n) for c, n in ((id_, "id"), (score, "score"), (low, "low"), (high, "high"))])
    every = anchors.withColumn("windows", F.array(window(None, None, -ANY_SCORE, ANY_SCORE)))
    near = _searched(points, shards, every, True, positives)
    part = lambda percent: F.col("score") * percent / 100
    own = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(window(F.col("vec_id"), F.col("score"), F.ceil(part(least_percent)), F.floor(part(most_percent)))).alias("windows")
    )
    found = _searched(points, shards, saved(anchors.join(own, "vec_id"), "positives"), False, negatives)
    return found.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
