"""Approximate nearest neighbours over learned partitions.

The index is fitted on a bounded sample: its neighbour graph is cut into balanced parts
that keep neighbours together, and a small classifier learns which parts a vector's
neighbours lie in. It then files every vector under its likeliest part and sends a
query to the likeliest few. There, queries are scored against all vectors, in blocks.
Where that leaves large parts, each is cut into cells in the same way, by a graph and a
classifier of its own.

Nearness is the inner product in double precision, summed in the order of the
components, so equal vectors get equal scores; ties go to the smaller id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.session import settled

GRAPH_NEIGHBOURS, SWEEPS, SLACK = 10, 10, 1.1
STEPS, RATE = 300, 2.0
# Most queries and vectors that are scored against each other in one group.
QUERY_BLOCK, VECTOR_BLOCK = 2000, 4000


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest others of each vector, as row numbers."""
    k = min(k, len(vectors) - 1)
    near = np.zeros((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 1024):
        scores = vectors[at : at + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        near[at : at + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k else 0
    return near


def balanced_parts(vectors: np.ndarray, near: np.ndarray, n_parts: int) -> np.ndarray:
    """A part for each vector: halves along the widest direction first, then vectors
    move to where most of their neighbours are, while there is room."""
    parts = np.zeros(len(vectors), np.int64)
    queue, count = [(np.arange(len(vectors)), n_parts)], 0
    while queue:
        rows, ways = queue.pop()
        if ways == 1:
            parts[rows] = count
            count += 1
            continue
        centred = vectors[rows] - vectors[rows].mean(0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order, cut = rows[np.argsort(centred @ direction, kind="stable")], len(rows) * (ways // 2) // ways
        queue += [(order[:cut], ways // 2), (order[cut:], ways - ways // 2)]
    sizes, room = np.bincount(parts, minlength=n_parts), int(np.ceil(len(vectors) / n_parts * SLACK))
    for _ in range(SWEEPS):
        moved = 0
        for row in range(len(vectors)):
            votes = np.bincount(parts[near[row]], minlength=n_parts)
            votes[(sizes >= room) & (np.arange(n_parts) != parts[row])] = -1
            best = int(votes.argmax())
            if votes[best] > votes[parts[row]]:
                sizes[parts[row]] -= 1
                sizes[best] += 1
                parts[row] = best
                moved += 1
        if moved * 100 < len(vectors):
            break
    return parts


@dataclass
class Router:
    """A linear classifier from a vector to the parts its neighbours lie in."""

    weights: np.ndarray

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """All parts, the likeliest first, for each vector."""
        return np.argsort(-(_lengthened(vectors) @ self.weights), axis=1, kind="stable")


def _lengthened(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors with a constant component."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([vectors / np.maximum(lengths, 1e-300), np.ones((len(vectors), 1))])


def fit_router(vectors: np.ndarray, n_parts: int) -> Router:
    """Cut the sample's neighbour graph into parts and learn to predict them."""
    rows = _lengthened(vectors)
    if n_parts == 1 or len(vectors) <= n_parts:
        return Router(np.zeros((rows.shape[1], 1)))
    near = neighbour_graph(vectors, GRAPH_NEIGHBOURS)
    parts = balanced_parts(vectors, near, n_parts)
    wanted = np.zeros((len(rows), n_parts))
    np.add.at(wanted, (np.arange(len(rows))[:, None], np.hstack([parts[near], parts[:, None]])), 1)
    wanted /= wanted.sum(1, keepdims=True)
    weights, speed = np.zeros((rows.shape[1], n_parts)), 0.0
    for _ in range(STEPS):  # logistic regression by gradient steps with momentum
        scores = rows @ weights
        chance = np.exp(scores - scores.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        speed = 0.9 * speed + RATE * rows.T @ (wanted - chance) / len(rows)
        weights = weights + speed
    return Router(weights)


def parts_needed(router: Router, vectors: np.ndarray, k: int, recall: float) -> int:
    """How many of the likeliest parts hold this share of the ``k`` nearest others, on
    average over the sample itself."""
    n_parts = router.weights.shape[1]
    if n_parts == 1 or len(vectors) < 2:
        return 1
    order = router.parts(vectors)
    place = np.argsort(order, axis=1)  # when each part's turn comes
    turns = np.take_along_axis(place, order[neighbour_graph(vectors, k), 0], 1)
    shares = np.bincount(turns.ravel(), minlength=n_parts).cumsum() / turns.size
    return min(n_parts, int(np.searchsorted(shares, recall)) + 1)


@dataclass
class Index:
    """Routers on two levels: to a part, and on to a cell of it.

    ``wanted`` tells how many of the likeliest parts, and of each part's cells, a query
    searches. A part without a router is a single cell. Cells are numbered through.
    """

    top: Router
    wanted: int
    cells: dict[int, tuple[Router, int]]

    def __post_init__(self) -> None:
        counts = [self.cells[p][0].weights.shape[1] if p in self.cells else 1 for p in range(self.top.weights.shape[1])]
        self.first = np.concatenate(([0], np.cumsum(counts)))

    def _cells(self, part: int, vectors: np.ndarray) -> np.ndarray:
        """The cells of a part in the order in which they suit each vector."""
        order = self.cells[part][0].parts(vectors) if part in self.cells else np.zeros((len(vectors), 1), np.int64)
        return order + self.first[part]

    def filed(self, vectors: np.ndarray) -> np.ndarray:
        """The cell that each vector belongs to."""
        part, cell = self.top.parts(vectors)[:, 0], np.zeros(len(vectors), np.int64)
        for p in np.unique(part):
            cell[part == p] = self._cells(p, vectors[part == p])[:, 0]
        return cell

    def searched(self, vectors: np.ndarray, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """The cells to search for each vector: more than wanted, if these hold fewer than
        ``least`` vectors."""
        order = self.top.parts(vectors)
        found: list[list[np.ndarray]] = [[] for _ in vectors]
        for turn in range(order.shape[1]):
            open_ = np.array([turn < self.wanted or sum(int(sizes[c].sum()) for c in own) < least for own in found])
            if not open_.any():
                break
            for p in np.unique(order[open_, turn]):
                rows = np.flatnonzero(open_ & (order[:, turn] == p))
                cells = self._cells(p, vectors[rows])
                few = self.cells[p][1] if p in self.cells else 1
                for row, own in zip(rows, cells):
                    # What a part's likeliest cells hold may not be enough on its own.
                    short = least - sum(int(sizes[c].sum()) for c in found[row])
                    found[row].append(own[: max(few, int(np.searchsorted(np.cumsum(sizes[own]), short)) + 1)])
        return [np.concatenate(own) for own in found]


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The inner products of vectors row by row, each summed component by component."""
    total = np.zeros(len(queries))
    for q, v in zip(queries.T, vectors.T):
        total += q * v
    return total


def shortlist(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row numbers that hold the ``k`` nearest vectors of each query, pairs in
    ``own`` left out.

    A matrix product adds up in another order than ``inner_products``. What can be among
    the nearest once scored exactly lies within twice the largest rounding error.
    """
    scores = queries @ vectors.T
    scores[own] = -np.inf
    margin = 4 * queries.shape[1] * np.finfo(float).eps * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    edge = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(queries), -np.inf)
    return np.nonzero((scores >= (edge - margin)[:, None]) & (scores > -np.inf))


def _scored(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of each query within one group of rows."""
    vectors, queries = rows[~rows["query"]].sort_values("vec_id"), rows[rows["query"]]
    if vectors.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    ids, asked = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    table, found = np.stack(vectors["vector"].tolist()), []
    for at in range(0, len(queries), 250):
        some, names = np.stack(queries["vector"].iloc[at : at + 250].tolist()), asked[at : at + 250]
        query, near = shortlist(some, table, names[:, None] == ids[None, :], k)
        score = inner_products(some[query], table[near])
        order = np.lexsort((ids[near], -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        best = order[place < k]
        found.append(pd.DataFrame({"query_id": names[query[best]], "vec_id": ids[near[best]], "score": score[best]}))
    return pd.concat(found)


def _cell_of(index: Index):
    """A function that files vectors in the index."""

    @F.pandas_udf("int")
    def cell_of(batch: pd.Series) -> pd.Series:
        return pd.Series(index.filed(np.stack(batch.tolist())) if len(batch) else [], dtype="int32")

    return cell_of


def _fitted_cells(filed: DataFrame, sizes: dict[int, int], part_size: int, sample: int, k: int, recall: float) -> dict[int, tuple[Router, int]]:
    """A router for the cells of each part, and how many of them a query needs. Each is
    fitted in a task, on up to ``sample`` vectors."""
    turn = F.row_number().over(Window.partitionBy("part").orderBy(F.xxhash64("vec_id", "vector")))
    some = filed.withColumn("turn", turn).filter(F.col("turn") <= sample)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        part, vectors = int(rows["part"].iloc[0]), np.stack(rows["vector"].tolist())
        router = fit_router(vectors, max(1, sizes[part] // part_size))
        return pd.DataFrame({"part": [part], "length": [len(router.weights)], "weights": [router.weights.tobytes()], "wanted": [parts_needed(router, vectors, k, recall)]})

    rows = some.groupBy("part").applyInPandas(fit, "part int, length int, weights binary, wanted int").collect()
    return {row["part"]: (Router(np.frombuffer(row["weights"]).reshape(row["length"], -1)), row["wanted"]) for row in rows}


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
    part_size: int = 2000, split: int = 256, recall: float = 0.95, sample: int = 8192,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query.

    ``queries`` has the same columns as ``vectors``; a query is not its own neighbour. The
    index has a part for each ``part_size`` vectors. From ``split`` parts on it has two levels:
    ``split`` parts, each cut into cells of that size. Every level is fitted on up to
    ``sample`` vectors of its own; every vector is filed. A query searches as many parts as
    the samples need for this ``recall``, and more until they hold ``k`` others. Where vectors
    form groups that is a few, however many there are. Where they lie evenly it is most of
    them, so the work then grows with queries times vectors.

    Rows take no part if their id is missing, or if the vector is missing, empty, all
    zeros, holds a missing or non-finite component, or differs in length from most. Rows
    that share an id are separate vectors, but a neighbour appears once per query.

    Of equal vectors only the ``k + 1`` smallest ids are filed: ties go to smaller ids, so
    no other copy can ever be among the nearest. A vector with very many copies thus
    costs no more than others.
    """
    spark = vectors.sparkSession
    sound = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists("vector", lambda x: x != 0)

    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).filter(F.col("vec_id").isNotNull() & sound)

    lengths = usable(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = lengths["n"] if lengths else 0
    copies = Window.partitionBy("vector").orderBy("vec_id")
    kept = usable(vectors).filter(F.size("vector") == length).distinct().withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    kept = settled(kept.drop("copy"), "vectors")
    n_parts = max(1, kept.count() // part_size)
    deep = n_parts > split
    rows = kept.orderBy(F.xxhash64("vec_id", "vector")).limit(sample).collect()
    fitted = np.array([row["vector"] for row in rows]).reshape(len(rows), length)
    level = recall**0.5 if deep else recall
    router = fit_router(fitted, min(n_parts, split))
    index = Index(router, parts_needed(router, fitted, k, level), {})
    filed = settled(kept.withColumn("part", _cell_of(index)("vector")), "filed")
    sizes = {row["part"]: row["count"] for row in filed.groupBy("part").count().collect()}
    if deep:
        index = Index(router, index.wanted, _fitted_cells(filed, sizes, part_size, sample, k, level))
        filed = settled(kept.withColumn("part", _cell_of(index)("vector")), "filed")
        sizes = {row["part"]: row["count"] for row in filed.groupBy("part").count().collect()}
    n_parts = int(index.first[-1])
    held = np.array([sizes.get(part, 0) for part in range(n_parts)])

    @F.pandas_udf("array<int>")
    def searched(batch: pd.Series) -> pd.Series:
        found = index.searched(np.stack(batch.tolist()), held, k + 1) if len(batch) else []
        return pd.Series([cells.astype(np.int32) for cells in found], dtype=object)

    asked = usable(queries).filter(F.size("vector") == length).withColumn("part", F.explode(searched("vector")))
    asked = settled(asked, "queries")
    # Large parts are cut into blocks of queries and of vectors; every pair of blocks meets.
    loads = {row["part"]: row["count"] for row in asked.groupBy("part").count().collect()}
    grid = [(part, -(-loads.get(part, 0) // QUERY_BLOCK), -(-sizes.get(part, 0) // VECTOR_BLOCK)) for part in range(n_parts)]
    blocks = F.broadcast(spark.createDataFrame(grid, "part int, query_blocks int, vector_blocks int"))

    def dealt(df: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        placed = df.join(blocks, "part").filter((F.col(own) > 0) & (F.col(other) > 0))
        placed = placed.withColumn("own", F.pmod(F.xxhash64("vec_id"), own).cast("int")).withColumn("met", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        pair = ("own", "met") if query else ("met", "own")
        return placed.select("part", F.col(pair[0]).alias("query_block"), F.col(pair[1]).alias("vector_block"), "vec_id", "vector", F.lit(query).alias("query"))

    met = dealt(asked, "query_blocks", "vector_blocks", True).union(dealt(filed, "vector_blocks", "query_blocks", False))
    found = met.groupBy("part", "query_block", "vector_block").applyInPandas(lambda rows: _scored(rows, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", rank)
    return best.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
