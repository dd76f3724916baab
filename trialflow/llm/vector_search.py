"""Exact top-k search by inner product with a ball tree in every shard.

Every vector goes to the region whose centre is nearest, and each region is cut into shards of
bounded size, arranged as ball trees.  The centre and radius of a region or node bound the inner
product of any vector in it, so one whose bound lies below a query's current k-th score is skipped
with all that it holds.  Queries first search a shard of their own region, leaf by leaf in
order of the bounds.  The k-th score found there goes with them to the other regions, and only to
those that can still hold a better vector: few of them, if the vectors are clustered.

Components are whole numbers, so scores are exact; ties go to the smaller id.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialflow.llm.tables import in_batches, sized, stored

SHARD_VECTORS = 8192
BLOCK_QUERIES = 1024
LEAF_VECTORS = 64
TOP = 20
#: The centres of the regions come from about so many vectors, drawn at random; every vector is then dealt to one.
SAMPLE_VECTORS = 8192
REGIONS = 512

_NO_SCORE = -(2**62)
_PART_BITS = 32


@dataclass
class BallTree:
    """Leaves of a ball tree: ``order[first[i]:first[i + 1]]`` are the rows of leaf ``i``.

    ``levels`` holds, from the root down, each node's centre, radius and position of its parent.
    """

    order: np.ndarray
    first: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def build_tree(points: np.ndarray, leaf: int = LEAF_VECTORS) -> BallTree:
    """Halves the points along the widest direction between two far ones until leaves are small."""
    groups, parents, levels = [np.arange(len(points))], np.zeros(1, np.int64), []
    while True:
        centres = np.stack([points[g].mean(0) for g in groups])
        radii = np.array([np.sqrt(((points[g] - c) ** 2).sum(1).max()) for g, c in zip(groups, centres, strict=True)])
        levels.append((centres, radii, parents))
        if max(map(len, groups)) <= leaf:
            break
        halves, parents = [], []
        for i, group in enumerate(groups):
            if len(group) <= leaf:
                halves.append(group), parents.append(i)
                continue
            own = points[group]
            a = own[((own - centres[i]) ** 2).sum(1).argmax()]
            b = own[((own - a) ** 2).sum(1).argmax()]
            along = np.argsort(own @ (b - a), kind="stable")
            halves += [group[along[: len(along) // 2]], group[along[len(along) // 2 :]]]
            parents += [i, i]
        groups, parents = halves, np.array(parents)
    return BallTree(np.concatenate(groups), np.cumsum([0, *map(len, groups)]), levels)


def _ball_bounds(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Upper bounds of each query's inner products with the vectors in each ball."""
    # Rounding must never push a bound below a true score.
    norms = np.sqrt((queries**2).sum(1))[:, None]
    reach = radii * (1 + 1e-9) + 1e-9 * np.sqrt((centres**2).sum(1))
    return queries @ centres.T + norms * reach + 1e-6


def _leaf_bounds(tree: BallTree, queries: np.ndarray, floor: np.ndarray) -> np.ndarray:
    """Upper bounds of each query's inner products in each leaf; minus infinity below ``floor``."""
    above = np.zeros((len(queries), 1))
    for centres, radii, parents in tree.levels:
        bounds = _ball_bounds(queries, centres, radii)
        above = np.where((above[:, parents] == -np.inf) | (bounds < floor[:, None]), -np.inf, bounds)
    return above


def search(
    tree: BallTree, points: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray,
    top: int = TOP,
) -> tuple[np.ndarray, np.ndarray]:
    """The best ``top`` scores of each query with at least ``floor``, and their ids.

    ``points`` stand in order of ``ids``.  ``own`` holds the ids that are no candidates of their
    queries.  Unfilled places have ``_NO_SCORE``.  Each query visits the leaf of its highest bound
    first, then the others in order of their highest bounds, unless its k-th score is above the bound.
    """
    bounds = _leaf_bounds(tree, queries, floor)
    best = np.full((len(queries), top), _NO_SCORE, np.int64)
    place = np.full((len(queries), top), len(ids), np.int64)
    kth = floor.astype(np.float64)

    def visit(leaf: int, asking: np.ndarray) -> None:
        some = np.flatnonzero(asking & (bounds[:, leaf] >= kth))
        rows = np.sort(tree.order[tree.first[leaf] : tree.first[leaf + 1]])
        scores = (queries[some] @ points[rows].T).astype(np.int64)
        scores[ids[rows][None, :] == own[some][:, None]] = _NO_SCORE
        gains = (scores >= kth[some][:, None]).any(1)
        some, scores = some[gains], np.hstack([best[some[gains]], scores[gains]])
        places = np.hstack([place[some], np.broadcast_to(rows, (len(some), len(rows)))])
        order = np.lexsort((places, -scores))[:, :top]
        best[some] = np.take_along_axis(scores, order, 1)
        place[some] = np.take_along_axis(places, order, 1)
        kth[some] = np.maximum(kth[some], best[some, -1])

    nearest = bounds.argmax(1)
    for leaf in np.unique(nearest):
        visit(leaf, nearest == leaf)
    for leaf in np.argsort(-bounds.max(0), kind="stable"):
        visit(leaf, nearest != leaf)
    return best, np.append(ids, -1)[place]


def region_centres(sample: list[list[float]], regions: int) -> dict[int, np.ndarray]:
    """About ``regions`` centres among the sampled vectors, in one array per vector length."""
    by_width = defaultdict(list)
    for vector in sample:
        by_width[len(vector)].append(vector)
    leaf = -(-len(sample) // regions)
    return {width: build_tree(np.array(rows), leaf).levels[-1][0] for width, rows in by_width.items()}


def _deal(centres: dict[int, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the number of the nearest centre and the distance to it; -1 for lengths without centres."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            starts = np.cumsum(widths) - widths
            components = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            region, distance = np.full(len(widths), -1, np.int64), np.zeros(len(widths))
            for width in np.intersect1d(widths, list(centres)).tolist():
                at, middle = np.flatnonzero(widths == width), centres[width]
                points = components[starts[at][:, None] + np.arange(width)]
                region[at] = ((middle**2).sum(1) - 2 * points @ middle.T).argmin(1)
                distance[at] = np.sqrt(((points - middle[region[at]]) ** 2).sum(1))
            columns = [*batch.columns, pa.array(region), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "region", "distance"])

    return run


def _to_regions(
    balls: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sends the queries of each block to the regions that can hold a score above their floors.

    ``balls`` has the numbers, centres and radii of the regions for each vector length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                queries = np.frombuffer(row["queries"], np.float64).reshape(-1, width)
                own, floor = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["floor"], np.int64)
                regions, needed = [-1], np.ones((len(own), 1), bool)
                if width in balls:
                    regions, centres, radii = balls[width]
                    needed = _ball_bounds(queries, centres, radii) >= floor[:, None]
                for i in np.flatnonzero(needed.any(0)):
                    some = needed[:, i]
                    yield pa.record_batch({
                        "width": pa.array([width], pa.int32()), "region": pa.array([regions[i]], pa.int64()),
                        "home": pa.array([row["shard"]], pa.int64()), "query_ids": [own[some].tobytes()],
                        "queries": [queries[some].tobytes()], "floor": [floor[some].tobytes()],
                    })

    return run


def _planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts each shard in order of its ids and adds its ball tree, built once for all queries."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], np.int64)
            by_id = np.argsort(ids, kind="stable")
            points = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["width"])[by_id]
            yield pa.record_batch({
                "width": pa.array([row["width"]], pa.int32()), "shard": pa.array([row["shard"]], pa.int64()),
                "ids": [ids[by_id].tobytes()], "vectors": [points.tobytes()], "tree": [pickle.dumps(build_tree(points))],
            })


def _visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Searches each row's shard for its block of queries."""
    for batch in batches:
        for row in batch.to_pylist():
            width = row["width"]
            points = np.frombuffer(row["vectors"], np.float64).reshape(-1, width)
            ids = np.frombuffer(row["ids"], np.int64)
            queries = np.frombuffer(row["queries"], np.float64).reshape(-1, width)
            own = np.frombuffer(row["query_ids"], np.int64)
            floor = np.frombuffer(row["floor"], np.int64)
            best, best_ids = search(pickle.loads(row["tree"]), points, ids, queries, own, floor)
            found = (best != _NO_SCORE) & (best >= floor[:, None])
            yield pa.record_batch({
                "query_id": pa.array(np.repeat(own, found.sum(1))),
                "vec_id": pa.array(best_ids[found]), "score": pa.array(best[found]),
            })


def _packed(rows: DataFrame, part: str, names: tuple[str, str]) -> DataFrame:
    """One row per ``width`` and ``part`` with the ids, vectors and floors of its rows as binaries."""
    ids_name, vectors_name = names

    def pack(table: pa.Table) -> pa.Table:
        vectors = table.column("vector").combine_chunks()
        flat = np.ascontiguousarray(vectors.flatten().to_numpy(zero_copy_only=False), np.float64)
        return pa.table({
            "width": table.column("width")[:1], part: table.column(part)[:1],
            ids_name: [table.column("vec_id").to_numpy().astype(np.int64).tobytes()],
            vectors_name: [flat.tobytes()],
            "floor": [table.column("floor").to_numpy().astype(np.int64).tobytes()],
        })

    schema = f"width int, {part} long, {ids_name} binary, {vectors_name} binary, floor binary"
    return rows.select("width", part, "vec_id", "vector", "floor").groupBy("width", part).applyInArrow(pack, schema)


def _searched(blocks: DataFrame, shards: DataFrame) -> DataFrame:
    return blocks.join(shards, ["width", "shard"]).select(
        "width", "ids", "vectors", "tree", "query_ids", "queries", "floor"
    ).transform(in_batches, _visit, "query_id long, vec_id long, score long")


def top_inner_products(vectors: DataFrame, is_query: Column) -> DataFrame:
    """The ``TOP`` other vectors with the largest inner products for each query vector.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole-valued doubles; ``is_query`` selects the
    queries among them.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    - Rows without id, null or empty vectors and those with null, infinite or NaN components take no part.
    - Vectors of different lengths are never compared.
    - Rows that repeat a query's id ask once and are no candidates of that query; repeated
      candidates each take a place.
    - A query with fewer candidates has fewer rows; one without any, or an empty table, has none.
    - Scores are exact up to 2**53.
    """
    sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & sound).select(
        F.col("vec_id").cast("long"), "vector", F.size("vector").alias("width"), is_query.alias("asks")
    )
    count = rows.count()
    sample = rows.select("vector").sample(min(1.0, SAMPLE_VECTORS / max(1, count)), seed=1).collect()
    centres = region_centres([row.vector for row in sample], min(REGIONS, -(-count // SHARD_VECTORS)) or 1)
    dealt = stored(
        rows.transform(
            in_batches, _deal(centres),
            "vec_id long, vector array<double>, width int, asks boolean, region long, distance double",
        ),
        "search-vectors",
    )
    regions = stored(
        dealt.groupBy("width", "region").agg(
            F.max("distance").alias("radius"), F.ceil(F.count("*") / SHARD_VECTORS).alias("parts"),
            F.ceil(F.count_if("asks") / BLOCK_QUERIES).alias("blocks"),
        ),
        "search-regions",
    )
    placed = dealt.join(sized(regions), ["width", "region"])
    unknown = F.lit(_NO_SCORE).alias("floor")
    shard = _numbered(F.pmod(F.xxhash64("vec_id", "vector"), "parts"))
    shards = stored(
        _packed(placed.select("*", shard.alias("shard"), unknown), "shard", ("ids", "vectors"))
        .transform(in_batches, _planted, "width int, shard long, ids binary, vectors binary, tree binary"),
        "search-shards",
    )
    queries = placed.where("asks").dropDuplicates(["vec_id", "width"]).withColumn(
        "block", _numbered(F.pmod(F.xxhash64("vec_id"), "blocks"))
    )

    def at_home(blocks: DataFrame) -> DataFrame:
        region = F.shiftright("block", _PART_BITS).alias("region")
        return blocks.select("*", region).join(sized(regions.select("width", "region", "parts")), ["width", "region"]).withColumn(
            "shard", _numbered(F.pmod("block", "parts"))
        )

    names = ("query_ids", "queries")
    first = stored(_searched(at_home(_packed(queries.select("*", unknown), "block", names)), shards), "search-first")
    floors = first.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= TOP, F.min("score")).otherwise(_NO_SCORE).alias("known")
    )
    informed = queries.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("known", unknown))
    others = (
        at_home(_packed(informed, "block", names)).select("width", "shard", "query_ids", "queries", "floor")
        .transform(
            in_batches, _to_regions(_balls(regions, centres)),
            "width int, region long, home long, query_ids binary, queries binary, floor binary",
        )
        .join(sized(regions.select("width", "region", "parts")), ["width", "region"])
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("shard", _numbered(F.col("part"))).where("shard != home")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        first.union(_searched(others, shards)).withColumn("rank", place).where(F.col("rank") <= TOP)
        .select("query_id", "rank", "vec_id", "score")
    )


def _numbered(part: Column) -> Column:
    """One number for a part of a ``region``."""
    return F.shiftleft("region", _PART_BITS) + part


def _balls(regions: DataFrame, centres: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Numbers, centres and radii of the regions around ``centres`` that hold vectors, per vector length."""
    found = defaultdict(list)
    for row in regions.where("region >= 0").collect():
        found[row.width].append((row.region, row.radius))
    balls = {}
    for width, pairs in found.items():
        numbers = np.array([number for number, _ in pairs])
        balls[width] = numbers, centres[width][numbers], np.array([radius for _, radius in pairs])
    return balls
