"""Near-duplicate embeddings by counting collisions in one-dimensional projections.

Vectors are scaled to length one and projected on many random directions.
Each vector opens a window around its own value in every sorted projection,
and the vectors that fall into enough of its windows are compared with it
exactly. The number of windows asked for is computed from the wanted recall:
for a normal random direction, the difference of two projections depends on
the vectors' distance only, whatever the data.

Equal vectors of a label are compared once. The rest of a label is dealt out
in blocks, and each task compares two blocks, so no label has to fit into one
task. The work within a label still grows with the square of its different
vectors; the first projection leaves out the blocks that lie too far apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picsift.llm.components import components
from picsift.llm.staging import staged, table

N_PROJECTIONS = 16
#: Half a window's width, in standard deviations of the difference of two vectors just close enough.
WINDOW = 2.0
#: Accepted chance to miss one link.
MAX_MISS = 1e-7
BLOCK_ROWS = 1024
SEED = 20


def collisions_needed(max_miss: float = MAX_MISS) -> int:
    """The largest count that two vectors just close enough reach with a chance of 1 - max_miss."""
    hit = erf(WINDOW / sqrt(2))
    miss, needed = 0.0, 0
    while True:
        miss += comb(N_PROJECTIONS, needed) * hit**needed * (1 - hit) ** (N_PROJECTIONS - needed)
        if miss > max_miss:
            return needed
        needed += 1


@cache
def _directions(size: int) -> np.ndarray:
    return np.random.default_rng(SEED).standard_normal((size, N_PROJECTIONS))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of equal size as rows of length one."""
    rows = np.asarray(vectors.flatten(), np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each vector's size and its value in the first projection."""
    for batch in batches:
        values = [float((_matrix(pa.array([v.as_py()]), len(v)) @ _directions(len(v))[:, 0])[0]) for v in batch["embedding"]]
        yield batch.append_column("place", pa.array(values, pa.float64()))


_BLOCK = "label int, size int, low double, high double, block long, ids array<long>, weights array<long>, vectors binary"
_BLOCK_TYPES = [pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
_BLOCK_NAMES = ["label", "size", "low", "high", "block", "ids", "weights", "vectors"]


def _blocks(block_rows: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut rows sorted by label, size and place into blocks of one label and size."""
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys = np.stack([np.asarray(batch["label"]), np.asarray(batch["size"])])
            edges = [0, *(np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1), batch.num_rows]
            rows = []
            for first, end in ((k, end) for start, end in zip(edges, edges[1:]) for k in range(start, end, block_rows)):
                part = batch.slice(first, min(block_rows, end - first))
                label, size, places = part["label"][0].as_py(), part["size"][0].as_py(), np.asarray(part["place"])
                ids, weights = part["first_id"].to_pylist(), part["n"].to_pylist()
                rows.append([label, size, places[0], places[-1], number, ids, weights, _matrix(part["embedding"], size).tobytes()])
                number += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _BLOCK_TYPES)], _BLOCK_NAMES)

    return blocks


def _candidates(x: np.ndarray, y: np.ndarray, distance: float, needed: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows with enough collisions."""
    directions = _directions(x.shape[1])
    counts = np.zeros((len(x), len(y) + 1), np.int8)
    queries = np.arange(len(x))
    for from_x, from_y in zip((x @ directions).T, (y @ directions).T):
        order = np.argsort(from_y)
        low = np.searchsorted(from_y[order], from_x - WINDOW * distance)
        high = np.searchsorted(from_y[order], from_x + WINDOW * distance, side="right")
        # One more from a window's first row on, one less from its end on.
        steps = np.zeros((len(x), len(y) + 1), np.int8)
        steps[queries, low] += 1
        steps[queries, high] -= 1
        counts[:, order] += np.cumsum(steps[:, :-1], axis=1, dtype=np.int8)
    return np.nonzero(counts[:, :-1] >= needed)


def _compare(min_cosine: float):
    distance, needed = sqrt(2 - 2 * min_cosine), collisions_needed()

    def links(row: dict) -> list[tuple[int, int, int]]:
        x, y = (np.frombuffer(row[f"vectors_{s}"]).reshape(-1, row["size"]) for s in "xy")
        i, j = _candidates(x, y, distance, needed)
        same_block = row["block_x"] == row["block_y"]
        if same_block:
            i, j = i[i < j], j[i < j]
        close = np.concatenate(
            [np.zeros(0, bool), *(np.einsum("nd,nd->n", x[i[k : k + 65536]], y[j[k : k + 65536]]) >= min_cosine for k in range(0, len(i), 65536))]
        )
        i, j = i[close], j[close]
        ids = np.array(row["ids_x"] + row["ids_y"])
        weights = np.array(row["weights_x"] + row["weights_y"])
        a, b = i, j + (0 if same_block else len(x))
        linked = np.bincount(a, weights[b], len(ids)) + np.bincount(b, weights[a], len(ids))
        # Each linked row is tied to the smallest id that this pair of blocks joins it to.
        root = ids.copy()
        while True:
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            if (root == before).all():
                break
        found = np.flatnonzero(linked)
        return list(zip(ids[found].tolist(), linked[found].astype(int).tolist(), root[found].tolist()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = links(batch.slice(k, 1).to_pylist()[0])
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["first_id", "n_links", "root"])

    return compare


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = 0.98, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``embeddings`` (vec_id, embedding, label).

    Two vectors are linked when their labels are equal and not null and their
    cosine is at least ``min_cosine``. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest vec_id that links reach,
    and ``kept`` marks the vector that has it. Vectors that are null, empty or
    zero, or hold null, NaN or infinity, and rows without vec_id, have no
    links; vectors of different sizes aren't linked. Repeated rows count as
    one vector, and all of them come back. Other columns are ignored.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"), F.col("label").cast("int").alias("label"))
    finite = F.expr("coalesce(forall(embedding, x -> x is not null and not isnan(x) and abs(x) < float('infinity')), false)")
    usable = rows.where("vec_id is not null and label is not null").where(finite).where("exists(embedding, x -> x != 0)")
    same = ["label", "embedding"]
    classes = staged(
        usable.distinct().groupBy(same).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n")), "equal_vectors"
    )
    placed = staged(
        classes.withColumn("size", F.size("embedding")).mapInArrow(
            _project, "label int, embedding array<float>, first_id long, n long, size int, place double"
        ),
        "projected",
    )
    dealt = placed.repartitionByRange("label", "size", "place", "first_id").sortWithinPartitions("label", "size", "place", "first_id")
    blocks = staged(dealt.mapInArrow(_blocks(block_rows), _BLOCK), "blocks")

    def side(name: str) -> DataFrame:
        return blocks.select("block", *(F.col(c).alias(f"{c}_{name}") for c in ("ids", "weights", "vectors"))).withColumnRenamed("block", f"block_{name}")

    where = blocks.select("label", "size", "low", "high", "block")
    reach = WINDOW * 4 * sqrt(2 - 2 * min_cosine)
    pairs = (
        where.alias("x")
        .join(where.alias("y"), ["label", "size"])
        .where(f"x.block <= y.block and y.low <= x.high + {reach} and x.low <= y.high + {reach}")
        .select("size", F.col("x.block").alias("block_x"), F.col("y.block").alias("block_y"))
    )
    compared = pairs.join(side("x"), "block_x").join(side("y"), "block_y")
    links = staged(compared.mapInArrow(_compare(min_cosine), "first_id long, n_links long, root long"), "vector_links")

    counts = links.groupBy("first_id").agg(F.sum("n_links").alias("linked"))
    reached = components(links.select("first_id", "root")).toDF("first_id", "component")
    classes = classes.join(counts, "first_id", "left").join(reached, "first_id", "left").select(
        *same,
        (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    linked = usable.distinct().join(classes, same).groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (
        rows.select("vec_id")
        .join(linked, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.expr("vec_id is null or vec_id = component_id"))
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
