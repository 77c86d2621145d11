"""Approximate nearest neighbours by a forest of random-projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.llm.storage import stored

TREES = 8
#: Vectors in a leaf, as far as the sample allows.
LEAF_ROWS = 3000
#: Queries that are compared with a leaf at once.
LEAF_QUERIES = 4000
#: Numbers in the sample that the trees are fitted on; a leaf has at least
#: SAMPLE_LEAF rows of it.
SAMPLE_VALUES = 6_400_000
SAMPLE_LEAF = 50
#: Share of true neighbours that the search has to reach on the sample.
TARGET_RECALL = 0.96
SAMPLE_QUERIES = 256


@dataclass
class Tree:
    """Inner nodes with a plane each; a child below 0 is leaf ``-1 - child``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaves: int

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        at = np.full(len(vectors), 0 if len(self.offsets) else -1)
        while (inner := at >= 0).any():
            node = at[inner]
            side = np.einsum("nd,nd->n", vectors[inner], self.normals[node]) > self.offsets[node]
            at[inner] = self.children[node, side.astype(int)]
        return -1 - at


def fit_tree(sample: np.ndarray, leaf_rows: int, random: np.random.Generator) -> Tree:
    """Halves ``sample``, whose rows differ, again and again, across the line between two of them."""
    normals, offsets, children, leaves = [], [], [], 0
    waiting = [(np.arange(len(sample)), None)]
    while waiting:
        rows, parent = waiting.pop()
        if len(rows) <= leaf_rows:
            own, leaves = -1 - leaves, leaves + 1
        else:
            first, second = sample[random.choice(rows, 2, replace=False)]
            normal = first - second
            normal /= np.linalg.norm(normal) or 1.0
            along = sample[rows] @ normal
            own, middle = len(offsets), np.median(along)
            if middle == along.max():  # half of the rows lie there, and the others below
                middle = along[along < middle].max(initial=-np.inf)
            normals.append(normal)
            offsets.append(middle)
            children.append([0, 0])
            over = along > middle
            if not over.all():
                waiting += [(rows[~over], (own, 0)), (rows[over], (own, 1))]
            else:  # rounding leaves no difference
                children[own] = [-1 - leaves, -1 - leaves]
                leaves += 1
        if parent:
            children[parent[0]][parent[1]] = own
    width = sample.shape[1]
    return Tree(np.reshape(normals, (-1, width)), np.array(offsets), np.reshape(children, (-1, 2)).astype(int), leaves)


def search(forest: list[Tree], margins: list[list[float]], visits: int) -> list[tuple[int, int]]:
    """The ``visits`` most promising leaves of all trees, by one priority queue.

    ``margins`` has, for each tree, the query's signed distance to each plane.
    A node is as promising as the worst margin on the way to it.
    """
    queue = [(-np.inf, k, 0 if len(tree.offsets) else -1) for k, tree in enumerate(forest)]
    heapq.heapify(queue)
    found: dict[tuple[int, int], None] = {}
    while queue and len(found) < visits:
        worst, tree, node = heapq.heappop(queue)
        if node < 0:
            found[tree, -1 - node] = None
            continue
        margin = margins[tree][node]
        below, above = forest[tree].children[node]
        heapq.heappush(queue, (max(worst, margin), tree, int(below)))
        heapq.heappush(queue, (max(worst, -margin), tree, int(above)))
    return list(found)


def search_all(forest: list[Tree], queries: np.ndarray, visits: int) -> Iterator[list[tuple[int, int]]]:
    by_tree = [(queries @ tree.normals.T - tree.offsets).tolist() for tree in forest]
    for margins in zip(*by_tree, strict=True):
        yield search(forest, list(margins), visits)


def visits_needed(forest: list[Tree], sample: np.ndarray, queries: np.ndarray, k: int, target: float) -> int:
    """Leaves to visit so that ``target`` of the true neighbours in ``sample`` are met."""
    leaves = [tree.leaf_of(sample) for tree in forest]
    first_met = []
    for query, order in zip(queries, search_all(forest, queries, sum(t.leaves for t in forest)), strict=True):
        rank = {leaf: place for place, leaf in enumerate(order, 1)}
        for row in np.argsort(-(sample @ query), kind="stable")[: k + 1]:
            first_met.append(min(rank[t, int(own[row])] for t, own in enumerate(leaves)))
    return int(np.quantile(first_met, target, method="higher")) if first_met else 1


def rows_by_leaf(forest: list[Tree], sample: np.ndarray) -> list[list[np.ndarray]]:
    """For each tree and leaf, the numbers of the sample's rows in it."""
    found = []
    for tree in forest:
        leaf = tree.leaf_of(sample)
        order = np.argsort(leaf, kind="stable")
        found.append(np.split(order, np.searchsorted(leaf[order], np.arange(1, tree.leaves))))
    return found


def least_scores(
    queries: np.ndarray, visited: list[list[tuple[int, int]]], sample: np.ndarray, members: list[list[np.ndarray]], k: int
) -> np.ndarray:
    """A score that at least ``k`` rows in each query's visited leaves reach.

    It is the ``k``-th best of the sample's rows there, and -inf if there are fewer.
    """
    least = np.full(len(queries), -np.inf)
    step = max(1, 4_000_000 // max(1, len(sample)))
    for at in range(0, len(queries), step):
        for number, scores in enumerate(queries[at : at + step] @ sample.T, at):
            met = np.zeros(len(sample), bool)
            for tree, leaf in visited[number]:
                met[members[tree][leaf]] = True
            scores = scores[met]
            if len(scores) >= k:
                least[number] = np.partition(scores, len(scores) - k)[len(scores) - k]
    return least


def usable(vector: Column) -> Column:
    """Whether a vector has finite numbers only, and not all of them 0."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.empty((0, width))


def _lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    """One more coordinate that brings every vector to length ``norm``.

    A query gets 0 there, so that the largest inner product is the nearest.
    """
    rest = np.maximum(norm**2 - np.einsum("nd,nd->n", vectors, vectors), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def _best_in_leaf(k: int, width: int):
    def best(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        q, x = _matrix(queries["vector"], width), _matrix(rows["vector"], width)
        own, ids = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy()
        needed = queries["least"].to_numpy()
        found = []
        step = max(1, 4_000_000 // max(1, len(x)))
        for at in range(0, len(q) if len(x) else 0, step):
            part, part_ids = q[at : at + step], own[at : at + step]
            rough = part @ x.T
            keep = min(k, len(x))
            least = np.partition(rough, len(x) - keep, axis=1)[:, len(x) - keep]
            least = np.maximum(least, needed[at : at + step])
            slack = 1e-9 * np.abs(rough).max(initial=1)
            row, col = np.nonzero(rough >= least[:, None] - slack)
            exact = np.einsum("nd,nd->n", part[row], x[col])  # alike for equal vectors, unlike a matrix product
            order = np.lexsort((ids[col], -exact, row))
            row, col, exact = row[order], col[order], exact[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            top = place < k
            found.append(pd.DataFrame({"query_id": part_ids[row[top]], "vec_id": ids[col[top]], "score": exact[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return best


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, target: float = TARGET_RECALL) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``vectors`` where ``is_query``.

    Needs a unique ``vec_id`` and ``embedding``. Nearness is the inner product
    in double precision; ties go to the smaller ``vec_id``, and a row is never
    its own neighbour. Vectors that are null, zero, not finite or of another
    length than most take no part. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``.

    The trees are fitted on a sample of SAMPLE_VALUES numbers; every row is
    put into a leaf of each. How many leaves a query visits is measured on the
    sample, so that it meets ``target`` of the true neighbours there. Of equal
    vectors, only the ``k + 1`` smallest ids can be among a query's nearest, so
    the leaves hold no more of them, and the trees are fitted on one of each.
    Equal queries are searched for once, and leaves that many queries visit
    are compared with them in blocks. A leaf returns only rows that can still
    be among a query's nearest: the sample's rows in the visited leaves show
    which score that takes.
    """
    spark = vectors.sparkSession
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sizes = good.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max(norm).alias("norm"))
    most = sizes.orderBy(F.desc("n"), "width").first()
    width, longest = (most["width"], most["norm"]) if most else (1, 1.0)
    good = good.where(F.size("vector") == width)
    equal = Window.partitionBy("vector").orderBy("vec_id")
    rows = stored(good.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1))
    different = rows.where("copy = 1").select("vec_id", "vector")
    count = max(1, different.count())

    size = SAMPLE_VALUES // width
    taken = different.where(F.pmod(F.xxhash64("vec_id"), F.lit(count)) < size).toPandas().sort_values("vec_id")
    plain = _matrix(taken["vector"], width)
    sample = _lifted(plain, longest)
    random = np.random.default_rng(0)
    leaf_rows = max(SAMPLE_LEAF, int(LEAF_ROWS * len(sample) / count))
    forest = [fit_tree(sample, leaf_rows, random) for _ in range(TREES)]
    tried = random.permutation(len(plain))[:SAMPLE_QUERIES]
    visits = visits_needed(forest, sample, np.column_stack([plain[tried], np.zeros(len(tried))]), k, target)
    shared = spark.sparkContext.broadcast(forest)
    known = spark.sparkContext.broadcast((plain, rows_by_leaf(forest, sample)))

    def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            if len(frame):
                lifted = _lifted(_matrix(frame["vector"], width), longest)
                for number, tree in enumerate(shared.value):
                    yield frame.assign(tree=number, leaf=tree.leaf_of(lifted))

    def route(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            if len(frame):
                asked = _matrix(frame["vector"], width)
                leaves = list(search_all(shared.value, np.column_stack([asked, np.zeros(len(frame))]), visits))
                least = least_scores(asked, leaves, *known.value, k + 1)
                visited = frame[["query_id"]].assign(least=least, visited=leaves).explode("visited")
                visited["tree"], visited["leaf"] = zip(*visited.pop("visited"), strict=True)
                yield visited

    asking = good.where(is_query).withColumnRenamed("vec_id", "own_id")
    queries = stored(asking.groupBy("vector").agg(F.min("own_id").alias("query_id")))
    # The queries are few bytes but much work each, so they are dealt to all cores.
    dealt = queries.repartition(spark.sparkContext.defaultParallelism)
    routed = stored(dealt.mapInPandas(route, "query_id long, least double, tree int, leaf int"))
    leaf, block = ["tree", "leaf"], ["tree", "leaf", "block"]
    visited = routed.groupBy(leaf).agg(F.ceil(F.count("*") / LEAF_QUERIES).cast("int").alias("blocks"))
    routed = routed.join(visited, leaf).withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks").cast("int"))
    routed = routed.join(queries, "query_id").select("query_id", "least", "vector", *block)
    placed = rows.select("vec_id", "vector").mapInPandas(place, "vec_id long, vector array<double>, tree int, leaf int")
    placed = placed.join(visited, leaf).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    found = routed.groupBy(block).cogroup(placed.groupBy(block))
    found = found.applyInPandas(_best_in_leaf(k + 1, width), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = F.struct((-F.col("score")).alias("far"), "vec_id", "score")
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(order)), 1, k + 1).alias("best"))

    each = asking.join(queries, "vector").select("own_id", "query_id").join(best, "query_id")
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("own_id")), 1, k)
    ranked = each.select(F.col("own_id").alias("query_id"), F.posexplode(others).alias("place", "other"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "other.vec_id", "other.score")
