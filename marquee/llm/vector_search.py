"""Nearest neighbours by cosine with an inverted multi-index.

The two halves of each (normalised) vector are quantised separately; a cell is a
pair of centroids. A query walks the cells in order of summed distance until
they hold enough entries, and ranks those exactly. The share of all vectors that
this compares falls as the table grows.

Neighbouring cells are stored together as regions of even size. A query is sent
once to each region that holds a cell of its walk, together with the distance at
which the walk ends, so neither lists of cells nor results by cell are shuffled.

For searches that may miss nothing there is a second walk. No vector in a cell
can be nearer than the cell's distance less its radius, so it visits the cells
that may hold a nearer one; without clusters in the data, those are most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Centroids are fitted on this many vectors, chosen by a hash of their id.
SAMPLE = 16_384
ROWS_PER_CELL = 100
MAX_CENTROIDS = 1024
# The walk ends at ENTRIES * rows ** GROWTH entries. Both are set for vectors without any clusters, the hardest case.
ENTRIES, GROWTH = 2.6, 0.85
# No cell counts for more than this on the way, so that a group of copies doesn't end the walk.
MOST_OF_CELL = 4 * ROWS_PER_CELL
# Tables are cut into at least MIN_REGIONS regions, and into more once these would hold over REGION_ROWS entries.
MIN_REGIONS, REGION_ROWS = 16, 32_768
# Scores held by a task at a time.
SCORES = 1 << 24
_FOUND = "query_id bigint, vec_id bigint, score double"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = _matrix(vectors)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _fit(points: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    centroids = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(steps):
        nearest = _distances(points, centroids).argmin(axis=1)
        for i in np.unique(nearest):
            centroids[i] = points[nearest == i].mean(axis=0)
    return centroids


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


class MultiIndex:
    """Centroids of both halves, the radius around each, and the entries of each cell."""

    def __init__(self, sample: np.ndarray, rows: int):
        self.half = sample.shape[1] // 2
        k = int(min(MAX_CENTROIDS, len(sample), max(1, round((rows / ROWS_PER_CELL) ** 0.5))))
        self.centroids = [_fit(part, k) for part in (sample[:, : self.half], sample[:, self.half :])]
        self.radii = np.zeros((2, k))
        self.sizes = np.zeros((k, k), np.int64)
        self.enough = ENTRIES * rows**GROWTH

    def distances(self, units: np.ndarray) -> list[np.ndarray]:
        """Distances of both halves of each vector to their centroids."""
        return [_distances(p, c) for p, c in zip((units[:, : self.half], units[:, self.half :]), self.centroids)]

    def bounds(self, units: np.ndarray) -> list[np.ndarray]:
        """Least distances that the halves of an entry can have from each vector, by the entry's centroids."""
        return [np.maximum(d - r, 0) for d, r in zip(self.distances(units), self.radii)]

    def reach(self, left: np.ndarray, right: np.ndarray) -> float:
        """Summed squared distance of the last cell of the first walk."""
        sums = (left[:, None] ** 2 + right**2).ravel()
        order = np.argsort(sums)
        held = np.minimum(self.sizes.ravel()[order], MOST_OF_CELL).cumsum()
        return float(sums[order[min(np.searchsorted(held, self.enough), len(order) - 1)]]) + 1e-9

    def cells(self, left: np.ndarray, right: np.ndarray, limit: float | None) -> np.ndarray:
        """Filled cells of the first walk; with a limit, those within that summed squared distance."""
        limit = self.reach(left, right) if limit is None else limit
        return np.flatnonzero((left[:, None] ** 2 + right**2 <= limit) & (self.sizes > 0))

    def regions(self) -> tuple[int, np.ndarray, np.ndarray]:
        """Number of regions, and the first and last cell of each."""
        ends = self.sizes.ravel().cumsum()
        n = int(min(ends[-1], max(MIN_REGIONS, -(-ends[-1] // REGION_ROWS))))
        edges = -(-np.arange(n + 1) * ends[-1] // n)
        return n, np.searchsorted(ends, edges[:-1], "right"), np.searchsorted(ends, edges[1:] - 1, "right")


def usable(vector: Column) -> Column:
    """Whether a vector is present, not all zero, and free of null, NaN and infinite components."""
    squares = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    return F.coalesce((squares > 0) & (squares < float("inf")), F.lit(False))


def _compare(index: MultiIndex, queries: pd.DataFrame, rows: pd.DataFrame, k: int, exact: bool) -> Iterator[pd.DataFrame]:
    """The k best entries of a region for each query, among the cells within the query's limit."""
    # Of equal vectors the k + 1 least ids are enough, as one may be the query's own.
    rows = rows.sort_values("vec_id", ignore_index=True)
    copies = pd.Series([np.asarray(v).tobytes() for v in rows["vector"]])
    rows = rows[copies.groupby(copies, sort=False).cumcount() <= k].sort_values("cell", kind="stable")
    ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
    norms = np.sqrt((vectors**2).sum(axis=1))
    units = (vectors / norms[:, None]).astype(np.float32)
    cells, starts = np.unique(rows["cell"].to_numpy(), return_index=True)
    ends = [*starts[1:], len(ids)]
    # Twice the largest rounding error of a score in single precision.
    margin = 1.5e-7 * (vectors.shape[1] + 2)
    step = max(1, SCORES // len(ids))
    for start in range(0, len(queries), step):
        part = queries.iloc[start : start + step]
        asked, limit = _matrix(part["vector"]), part["limit"].to_numpy()
        lengths = np.sqrt((asked**2).sum(axis=1))
        wanted = asked / lengths[:, None]
        left, right = (d**2 for d in (index.bounds if exact else index.distances)(wanted))
        wanted = wanted.astype(np.float32)
        near = np.full((len(part), len(ids)), -2, np.float32)
        for cell, a, b in zip(cells, starts, ends):
            i, j = divmod(cell, left.shape[1])
            at = np.flatnonzero(left[:, i] + right[:, j] <= limit)
            near[at, a:b] = wanted[at] @ units[a:b].T
        own = pd.Index(ids).get_indexer(part["query_id"])
        near[np.flatnonzero(own >= 0), own[own >= 0]] = -2
        least = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -2.0)
        q, e = np.nonzero(near >= np.maximum(least - margin, -1.5)[:, None])
        scores = np.empty(len(q))
        for at in range(0, len(q), 1 << 16):
            x, y = q[at : at + (1 << 16)], e[at : at + (1 << 16)]
            scores[at : at + (1 << 16)] = (vectors[y] * asked[x]).sum(axis=1) / (norms[y] * lengths[x])
        order = np.lexsort([ids[e], -scores, q])
        found = {"query_id": part["query_id"].to_numpy()[q], "vec_id": ids[e], "score": scores}
        yield pd.DataFrame(found).iloc[order].groupby("query_id", sort=False).head(k)


def _search(index: MultiIndex, entries: DataFrame, asked: DataFrame, k: int, exact: bool) -> DataFrame:
    """The k best entries of each visited region for each query.

    With ``exact`` the queries' ``limit`` is the squared distance to beat; without, the first walk is made.
    """
    n, first, last = index.regions()

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            left, right = (index.bounds if exact else index.distances)(_unit(frame["vector"]))
            if not exact:
                frame["limit"] = [index.reach(a, b) for a, b in zip(left, right)]
            visited = np.zeros((len(frame), n), bool)
            for row, a, b, limit in zip(visited, left, right, frame["limit"]):
                cells = index.cells(a, b, limit)
                row[:] = np.searchsorted(cells, last, "right") > np.searchsorted(cells, first)
            for region in range(n):
                yield frame[visited[:, region]].assign(region=region)

    def best(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat(_compare(index, queries, rows, k, exact))

    kind = entries.schema["vector"].dataType.simpleString()
    visits = asked.mapInPandas(visit, f"query_id bigint, vector {kind}, limit double, region int")
    return visits.groupBy("region").cogroup(entries.groupBy("region")).applyInPandas(best, _FOUND)


def nearest_vectors(
    embeddings: DataFrame, queries: DataFrame, k: int = 5, vector: str = "embedding", exact: bool = False
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k rows of ``embeddings`` nearest to each query row.

    Both tables have ``vec_id`` and the vector column. ``score`` is the cosine
    in double precision; equal scores are ordered by ``vec_id``. Rows with the
    query's own ``vec_id`` are no candidates, and repeated rows count once.
    Vectors that are null, zero, or hold null, NaN or infinite components take
    no part, nor do those of another length than most have. An empty table gives
    an empty result.

    At least 9 in 10 of the true neighbours are found, and more where vectors
    form clusters; with ``exact`` all are, at up to the cost of comparing each
    query with every row.
    """
    spark = embeddings.sparkSession
    kind = embeddings.select(vector).schema[0].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    rows = embeddings.select("vec_id", F.col(vector).cast(kind).alias("vector")).filter(
        usable(F.col("vector")) & F.col("vec_id").isNotNull()
    )
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.filter(F.size("vector") == length["n"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    index = MultiIndex(_unit(sample["vector"]), length["count"])
    index.enough = max(index.enough, k + 1)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            left, right = index.distances(_unit(frame["vector"]))
            i, j = left.argmin(axis=1), right.argmin(axis=1)
            yield frame.assign(cell=i * left.shape[1] + j, left=left.min(axis=1), right=right.min(axis=1))

    schema = f"vec_id bigint, vector {kind}, cell bigint, left double, right double"
    entries = rows.mapInPandas(place, schema).dropDuplicates(["vec_id"]).checkpoint()
    cells = entries.groupBy("cell").agg(F.count(F.lit(1)).alias("size"), F.max("left"), F.max("right"))
    cells = cells.orderBy("cell").toPandas()
    i, j = np.divmod(cells["cell"].to_numpy(), index.sizes.shape[1])
    index.sizes[i, j] = cells["size"]
    np.maximum.at(index.radii[0], i, cells["max(left)"])
    np.maximum.at(index.radii[1], j, cells["max(right)"])
    # Each cell takes as many places in a row as it has entries, and each region as many places as the others.
    places = cells[["cell", "size"]].assign(start=cells["size"].cumsum() - cells["size"])
    at = F.col("start") + F.pmod(F.xxhash64("vec_id"), "size")
    region = F.floor(at * F.lit(index.regions()[0]) / F.lit(int(cells["size"].sum()))).cast("int")
    dealt = entries.join(F.broadcast(spark.createDataFrame(places)), "cell").select(
        "vec_id", "vector", "cell", region.alias("region")
    )
    asked = entries.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").select(
        F.col("vec_id").alias("query_id"), "vector"
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = _search(index, dealt, asked.withColumn("limit", F.lit(0.0)), k, exact=False)
    if exact:
        known = found.withColumn("r", F.row_number().over(by_score)).filter(F.col("r") == k)
        limit = 2 - 2 * F.coalesce("score", F.lit(-1.0)) + 1e-9
        limits = asked.join(known.select("query_id", "score"), "query_id", "left").select(
            "query_id", "vector", F.greatest(F.lit(1e-9), limit).alias("limit")
        )
        found = _search(index, dealt, limits, k, exact=True)
    return (
        found.withColumn("rank", F.row_number().over(by_score))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
