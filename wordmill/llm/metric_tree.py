"""Exact search for the vectors with the greatest inner product, in M-trees.

All vectors get one more coordinate that makes them equally long. The greatest inner products
with a query are then its smallest distances, and distances obey the triangle inequality. Each
tree is stored in pages. An entry of an inner page is a vector, the radius that covers all
vectors below it and its distance to the vector above; one of a leaf has that distance only.
A search opens the most promising page first. It skips an entry without computing anything
where the stored distances already show that it is too far away, and ends when no page left
can hold a better vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.operators.shared_tables import SharedTables
from wordmill.plans.tables import table

PAGE = 128  # entries
TREE_VECTORS = 16_384
QUERIES_PER_TASK = 4_096
PIVOT_BYTES = 8 << 20  # of all pivots, which travel to every task
SLACK = 1e-6  # of the length, for rounding

PAGE_SCHEMA = (
    "pivot int, part int, page int, leaf boolean, vectors array<long>, to_parent array<double>, "
    "radius array<double>, child array<int>, ids array<long>, id_ends array<int>"
)
FOUND_SCHEMA = "asked long, vec_id long, score long"


@dataclass(frozen=True)
class Space:
    """Vectors of ``size`` components, made equally long: ``length2`` is that length squared."""

    size: int
    length2: float

    @property
    def slack(self) -> float:
        return SLACK * (1 + self.length2**0.5)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """The additional coordinate of each vector."""
        return np.sqrt(np.maximum(self.length2 - (vectors * vectors).sum(axis=1), 0))

    def distances(self, vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Distances of ``vectors`` to one of them."""
        apart = vectors - other
        lift = self.lifted(vectors) - self.lifted(other[None])
        return np.sqrt((apart * apart).sum(axis=1) + lift * lift)

    def nearest(self, vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """The place of the nearest of ``centres`` for each vector."""
        products = vectors @ centres.T + np.outer(self.lifted(vectors), self.lifted(centres))
        return products.argmax(axis=1)

    def query_distances(self, scores: np.ndarray | float, query2: float) -> np.ndarray:
        """Distances that belong to inner products with a query of squared length ``query2``."""
        return np.sqrt(np.maximum(query2 + self.length2 - 2.0 * scores, 0))


def matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """A column of equally long lists as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def tree_pages(vectors: np.ndarray, centre: np.ndarray, space: Space) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray | None, list[int] | None]]:
    """(page, entries, distances to the vector above, radii, pages below) of one tree.

    Entries are row numbers of distinct ``vectors``; leaves have no radii. The vectors below
    a page are dealt to the nearest of a few of them until they fit one page.
    """
    exact = vectors.astype(float)
    todo, pages = [(np.arange(len(vectors)), centre.astype(float), 0)], 1
    while todo:
        rows, above, page = todo.pop()
        if len(rows) <= PAGE:
            yield page, rows, space.distances(exact[rows], above), None, None
            continue
        count = min(PAGE, max(2, 2 * len(rows) // PAGE))
        chosen = rows[np.linspace(0, len(rows) - 1, count).astype(int)]
        nearest = space.nearest(exact[rows], exact[chosen])
        entries, radii, below = [], [], []
        for k, entry in enumerate(chosen):
            own = rows[nearest == k]
            if len(own):
                entries.append(entry)
                radii.append(space.distances(exact[own], exact[entry]).max())
                below.append(pages)
                todo.append((own, exact[entry], pages))
                pages += 1
        yield page, np.array(entries), space.distances(exact[entries], above), np.array(radii), below


class Tree:
    """The pages of one tree, read for searching."""

    def __init__(self, pages: pa.Table, space: Space):
        self.space, self.computed = space, 0
        self.pages = {}
        for row in range(pages.num_rows):
            column = lambda name: pages.column(name)[row]
            array = lambda name: column(name).values.to_numpy(zero_copy_only=False)
            exact = array("vectors").reshape(-1, space.size)
            leaf = column("leaf").as_py()
            rest = (array("ids"), array("id_ends")) if leaf else (array("radius"), array("child"))
            self.pages[column("page").as_py()] = (leaf, exact, exact.astype(float), array("to_parent"), *rest)

    def best(self, query: np.ndarray, count: int, floor: int | None = None) -> list[tuple[int, int]]:
        """The ``count`` best (score, id) for a query, ties to smaller ids; those below ``floor``
        may be missing."""
        space, approximate = self.space, query.astype(float)
        query2 = float(approximate @ approximate)
        reach = lambda score: np.inf if score is None else float(space.query_distances(score, query2)) + space.slack
        found: list[tuple[int, int]] = []  # (-score, id)
        limit = reach(floor)
        queue: list[tuple[float, int, float | None]] = [(0.0, 0, None)]  # least distance, page, distance above
        while queue and queue[0][0] <= limit:
            _, page, above = heappop(queue)
            leaf, exact, vectors, to_parent, first, second = self.pages[page]
            radius = 0.0 if leaf else first
            near = np.arange(len(vectors)) if above is None else np.flatnonzero(np.abs(above - to_parent) - radius <= limit)
            if not len(near):
                continue
            self.computed += len(near)
            distances = space.query_distances(vectors[near] @ approximate, query2)
            if leaf:
                near = near[distances <= limit]
                if not len(near):
                    continue
                for row, score in zip(near.tolist(), (exact[near] @ query).tolist()):
                    begin = second[row - 1] if row else 0
                    found += [(-score, int(i)) for i in first[begin : second[row]]]
                found = sorted(found)[:count]
                if len(found) == count:
                    limit = min(limit, reach(-found[-1][0]))
            else:
                least = np.maximum(distances - radius[near], 0.0)
                for k in np.flatnonzero(least <= limit):
                    heappush(queue, (float(least[k]), int(second[near[k]]), float(distances[k])))
        return [(-score, i) for score, i in found]


class Index:
    """Stored M-trees over all vectors. Answers are exact for up to ``count`` results."""

    def __init__(self, vectors: DataFrame, count: int):
        """``vectors`` has (vec_id, vector) with whole numbers, and each id once. Of equal vectors only the
        ``count`` smallest ids can be among the best, so no more are kept."""
        self.tables, self.count = SharedTables(vectors.sparkSession), count
        first = Window.partitionBy("vector").orderBy("vec_id")
        # Spark trims the ids of a vector within each task before they are shuffled.
        few = vectors.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)
        points = self.tables.store("points", few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
        length2 = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
        self.points, size, longest = points.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(length2)).first()
        self.space = Space(size or 1, longest or 0.0)
        if self.points:
            self._build(points)

    def _build(self, points: DataFrame) -> None:
        space = self.space
        pivots = min(-(-self.points // TREE_VECTORS), max(1, PIVOT_BYTES // (8 * space.size)))
        sample = points.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(pivots)
        self.pivots = np.array([self.padded(r.vector) for r in sample.collect()], np.int64)
        centres = self.pivots.astype(float)

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    nearest = space.nearest(matrix(batch.column("vector"), space.size).astype(float), centres)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.astype(np.int32))], ["vector", "ids", "pivot"])

        dealt = self.tables.store("dealt", self.fitted(points, "vector").select("vector", "ids").mapInArrow(deal, "vector array<long>, ids array<long>, pivot int"))
        # At most as many rows as pivots.
        sizes = dict(dealt.groupBy("pivot").count().collect())
        self.parts = np.array([-(-sizes.get(p, 0) // TREE_VECTORS) for p in range(len(centres))])
        parts = dealt.sparkSession.createDataFrame([(p, int(n)) for p, n in enumerate(self.parts)], "pivot int, parts int")
        part = F.pmod(F.xxhash64("vector"), F.col("parts")).cast("int").alias("part")
        dealt = dealt.join(F.broadcast(parts), "pivot").select("pivot", part, "vector", "ids")
        schema, pivot_vectors = _arrow_schema(), self.pivots

        def build(tree: pa.Table) -> pa.Table:
            pivot, part = (tree.column(c)[0].as_py() for c in ("pivot", "part"))
            vectors, ids = matrix(tree.column("vector"), space.size), tree.column("ids").to_pylist()
            pages = []
            for page, entries, to_parent, radii, below in tree_pages(vectors, pivot_vectors[pivot], space):
                row = {"pivot": pivot, "part": part, "page": page, "leaf": radii is None, "vectors": vectors[entries].ravel(), "to_parent": to_parent, "radius": radii, "child": below, "ids": None, "id_ends": None}
                if radii is None:
                    own = [ids[e] for e in entries]
                    row |= {"ids": [i for x in own for i in x], "id_ends": np.cumsum([len(x) for x in own])}
                pages.append(row)
            return pa.Table.from_pylist(pages, schema=schema)

        self.pages = self.tables.store("pages", dealt.groupBy("pivot", "part").applyInArrow(build, PAGE_SCHEMA))
        # The root page of a tree shows how far its vectors lie from the pivot.
        reach = F.array_max(F.when(F.col("leaf"), F.col("to_parent")).otherwise(F.zip_with("to_parent", "radius", lambda a, b: a + b)))
        far = dict(self.pages.where("page = 0").groupBy("pivot").agg(F.max(reach)).collect())
        self.radii = np.array([far.get(p, 0.0) for p in range(len(centres))])

    def padded(self, vector: list[int]) -> list[int]:
        return (list(vector) + [0] * self.space.size)[: self.space.size]

    def fitted(self, rows: DataFrame, column: str) -> DataFrame:
        """``rows`` with vectors of the index's size: shorter ones get zeros, and further
        components, which no indexed vector has, are left out."""
        size = self.space.size
        same = F.slice(F.concat(column, F.array_repeat(F.lit(0).cast("long"), size)), 1, size)
        return rows.withColumn(column, F.when(F.size(column) == size, F.col(column)).otherwise(same))

    def best(self, queries: DataFrame) -> DataFrame:
        """(asked, vec_id, score) with the ``count`` best vectors for each (asked, vector).

        Every query first searches the tree of its nearest pivot. What it finds there rules
        out other trees, and the rest are searched for better vectors only.
        """
        if not self.points:
            return queries.sparkSession.createDataFrame([], FOUND_SCHEMA)
        queries = self.fitted(queries.select("asked", "vector"), "vector")
        first = self.tables.store("first", self._search(queries.withColumn("floor", F.lit(None).cast("long")), True))
        known = first.groupBy("asked").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
        floor = F.when(F.col("n") >= self.count, F.col("least")).alias("floor")
        rest = self._search(queries.join(known, "asked", "left").select("asked", "vector", floor), False)
        order = Window.partitionBy("asked").orderBy(F.col("score").desc(), "vec_id")
        return first.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= self.count).drop("rank")

    def _search(self, queries: DataFrame, nearest_only: bool) -> DataFrame:
        """Search the first tree of each query's nearest pivot, or all others within reach."""
        space, radii, parts, count = self.space, self.radii, self.parts, self.count
        centres = self.pivots.astype(float)

        def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                vectors = matrix(batch.column("vector"), space.size).astype(float)
                squares = (vectors * vectors).sum(axis=1)[:, None]
                apart = space.query_distances(vectors @ centres.T, squares)
                own = np.where(parts > 0, apart, np.inf).argmin(axis=1)
                if nearest_only:
                    row, pivot, part = np.arange(len(own)), own, np.zeros(len(own), int)
                else:
                    floor = batch.column("floor").cast(pa.float64()).to_numpy(zero_copy_only=False)[:, None]
                    limit = np.where(np.isnan(floor), np.inf, space.query_distances(floor, squares) + space.slack)
                    row, pivot = np.nonzero((apart - radii <= limit) & (parts > 0))
                    repeats = parts[pivot]
                    part = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
                    row, pivot = np.repeat(row, repeats), np.repeat(pivot, repeats)
                    new = (part > 0) | (pivot != own[row])
                    row, pivot, part = row[new], pivot[new], part[new]
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(pivot.astype(np.int32)), pa.array(part.astype(np.int32))], [*batch.schema.names, "pivot", "part"])

        tree = ["pivot", "part"]
        name = "visits_first" if nearest_only else "visits_rest"
        asked = self.tables.store(name, queries.mapInArrow(visits, "asked long, vector array<long>, floor long, pivot int, part int"))
        # A tree that very many queries visit is read by several tasks.
        shares = asked.groupBy(*tree).agg(F.ceil(F.count(F.lit(1)) / QUERIES_PER_TASK).alias("shares"))
        asked = asked.join(shares, tree).withColumn("share", F.pmod(F.xxhash64("asked"), F.col("shares"))).drop("shares")
        pages = self.pages.join(shares, tree).withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).drop("shares")

        def search(pages: pa.Table, asked: pa.Table) -> pa.Table:
            found = []
            if pages.num_rows and asked.num_rows:
                tree = Tree(pages, space)
                vectors = matrix(asked.column("vector"), space.size)
                for query, vector, floor in zip(asked.column("asked").to_pylist(), vectors, asked.column("floor").to_pylist()):
                    found += [(query, i, score) for score, i in tree.best(vector, count, floor)]
            return pa.table({n: pa.array([f[k] for f in found], pa.int64()) for k, n in enumerate(("asked", "vec_id", "score"))})

        key = [*tree, "share"]
        return pages.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, FOUND_SCHEMA)


def _arrow_schema() -> pa.Schema:
    lists = {"vectors": pa.int64(), "to_parent": pa.float64(), "radius": pa.float64(), "child": pa.int32(), "ids": pa.int64(), "id_ends": pa.int32()}
    plain = [("pivot", pa.int32()), ("part", pa.int32()), ("page", pa.int32()), ("leaf", pa.bool_())]
    return pa.schema([*plain, *((name, pa.list_(kind)) for name, kind in lists.items())])


def most_similar(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` greatest inner products for every query.

    Both tables have (vec_id, vector), vectors being lists of whole numbers. A query is not
    compared with rows of its own id. Ties go to smaller ids, and a query gets fewer rows if
    there are fewer vectors. Missing components count as 0. Rows without an id or vector
    take no part, repeated rows count once, and an id with several vectors has the least of
    them. Scores must fit 64 bits.
    """
    tables = SharedTables(vectors.sparkSession)
    one_each = lambda rows: rows.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    # One more result than asked for makes up for the query itself.
    index = Index(one_each(vectors), k + 1)
    known = tables.store("queries", one_each(queries).withColumnRenamed("vec_id", "query_id"))
    # Equal queries are searched for once, under a number that stays fixed when stored.
    distinct = tables.store("distinct", known.select("vector").distinct().withColumn("asked", F.monotonically_increasing_id()))
    found = index.best(distinct)
    pairs = known.join(distinct, "vector").select("query_id", "asked").join(found, "asked").where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(rows: DataFrame, vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """(vec_id, vector) with each component times ``scale``, rounded down. Vectors that are
    null or have a null or non-finite component are left out."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return rows.where(finite).select("vec_id", F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar embeddings for each one whose id is divisible by 50."""
    vectors = SharedTables(spark).store("vectors", whole_vectors(table(spark, folder, "embeddings")))
    return most_similar(vectors, vectors.where("vec_id % 50 = 0"))
