"""Near-duplicate vectors by lattice hashing.

Each hash table projects unit vectors to a few random directions and decodes the
result, eight coordinates at a time, to the nearest point of the E8 lattice.  A
vector is filed under its own cell and under the neighbouring cells that it is
closest to.  Vectors that share a cell are compared by their exact cosine.

A pair that meets in several cells counts once: only in the first cell, by key,
that both are filed under.  Cells with many vectors are cut into blocks that meet
two by two, and a task returns counts and the links that span its groups, so the
output does not grow with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.llm.shared import components, forest, mixed, stage

SIMILAR = 0.9
TABLES = 12
# E8 blocks per table, size of a cell, and neighbouring cells tried besides the own one.  Projections of unit
# vectors spread alike whatever their dimensions, so one size suits all.
BLOCKS = 3
CELL = 2.8
NEIGHBOURS = 3
SEED = 8
# Vectors of one cell that a task compares with as many others.
BLOCK_VECTORS = 1500
# Filed vectors that share a task.
TASK_VECTORS = 20_000


def nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest point to each row among integer vectors with an even sum (D8)."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=-1)[..., None]
    step = np.where(np.take_along_axis(off, worst, -1) >= 0, 1.0, -1.0)
    odd = (near.sum(axis=-1, keepdims=True) % 2) != 0
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + np.where(odd, step, 0.0), -1)
    return near


def decode(x: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point to each row of eight coordinates: D8, or D8 shifted by a half."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(-1, keepdims=True) <= ((x - half) ** 2).sum(-1, keepdims=True)
    return np.where(nearer, whole, half)


def roots() -> np.ndarray:
    """The 240 shortest E8 vectors: steps from a cell to its neighbours."""
    pairs = [(i, j) for i in range(8) for j in range(i)]
    whole = [[a * (k == i) + b * (k == j) for k in range(8)] for i, j in pairs for a in (1, -1) for b in (1, -1)]
    signs = 1 - 2 * (np.arange(256)[:, None] >> np.arange(8) & 1)
    return np.concatenate([np.array(whole, float), signs[signs.prod(axis=1) == 1] / 2])


def cells(unit: np.ndarray) -> np.ndarray:
    """Keys of the cells that each unit vector is filed under: ``TABLES * (1 + NEIGHBOURS)`` columns.

    The neighbours of a table are the cells next nearest to the vector, changing one E8 block at a time.
    """
    size = unit.shape[1]
    rng, step = np.random.default_rng([SEED, size]), roots()
    out = []
    for table in range(TABLES):
        seen = unit @ rng.standard_normal((size, 8 * BLOCKS)) / CELL + rng.random(8 * BLOCKS)
        points, ways, costs = [], [], []
        for b in range(BLOCKS):
            x = seen[:, 8 * b : 8 * b + 8]
            home = decode(x)
            # Distance gained by a step r from the own cell: |r|^2 - 2 r (x - home), and |r|^2 = 2.
            cost = 2 - 2 * (x - home) @ step.T
            best = np.argpartition(cost, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
            points.append(home)
            ways.append(best)
            costs.append(np.take_along_axis(cost, best, 1))
        codes = [mixed(_code(p, b)) for b, p in enumerate(points)]
        own = sum(codes[1:], codes[0])
        keys = [own]
        order = np.argsort(np.concatenate(costs, axis=1), axis=1)[:, :NEIGHBOURS]
        way = np.concatenate(ways, axis=1)
        for n in range(NEIGHBOURS):
            block, chosen = order[:, n] // NEIGHBOURS, np.take_along_axis(way, order[:, n : n + 1], 1)[:, 0]
            key = own.copy()
            for b in range(BLOCKS):
                at = block == b
                key[at] += mixed(_code(points[b][at] + step[chosen[at]], b)) - codes[b][at]
            keys.append(key)
        # The table's number leads the key, so no two tables share one.
        out += [(mixed(k + np.uint64(size)) >> np.uint64(8)) | np.uint64(table << 56) for k in keys]
    return np.stack(out, axis=1).view(np.int64)


def _code(points: np.ndarray, block: int) -> np.ndarray:
    code = np.full(len(points), block + 1, np.uint64)
    for column in np.rint(2 * points).astype(np.int64).view(np.uint64).T:
        code = code * np.uint64(0x100000001B3) + column
    return code


def unit_rows(vectors: list) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of equal length as unit rows in double precision, and which rows have a direction."""
    rows = np.array([[np.nan if v is None else v for v in row] for row in vectors], np.float64).reshape(len(vectors), -1)
    largest = np.abs(rows).max(axis=1, initial=0)
    valid = np.isfinite(largest) & (largest > 0)
    rows = np.where(valid[:, None], rows, 0) / np.where(valid, largest, 1)[:, None]
    return rows / np.maximum(np.linalg.norm(rows, axis=1), 1e-300)[:, None], valid


def _filed(vectors: DataFrame) -> DataFrame:
    """``id, copies, unit, cells`` of each distinct vector that has a direction."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = part.column("embedding").to_pylist()
                for size in {len(r) for r in rows}:
                    at = [i for i, r in enumerate(rows) if len(r) == size]
                    unit, valid = unit_rows([rows[i] for i in at])
                    kept = part.take(pa.array(np.array(at)[valid]))
                    if kept.num_rows:
                        yield pa.RecordBatch.from_arrays(
                            [kept.column("id"), kept.column("copies"), pa.array(list(unit[valid])), pa.array(list(cells(unit[valid])))],
                            ["id", "copies", "unit", "cells"],
                        )

    return vectors.mapInArrow(run, "id bigint, copies bigint, unit array<double>, cells array<bigint>")


def _first_shared(one: np.ndarray, two: np.ndarray, key: int) -> np.ndarray:
    """Whether ``key`` is the smallest cell that each two rows share."""
    per, table = NEIGHBOURS + 1, (key >> 56) + 1
    one, two = one[:, : table * per].reshape(len(one), table, per), two[:, : table * per].reshape(len(two), table, per)
    same = one[:, :, :, None] == two[:, :, None, :]
    return ~(same & (one[:, :, :, None] < key)).any(axis=(1, 2, 3))


def _compared(members: DataFrame, similar: float) -> DataFrame:
    """Rows ``a, b, n``: a link that is needed to span a group (``n`` NULL), or ``n`` further links of ``a`` (``b`` NULL)."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        ids, copies, cell = (table.column(c).to_numpy() for c in ("id", "copies", "cell"))
        block, low, high = table.column("block").to_numpy(), table.column("low")[0].as_py(), table.column("high")[0].as_py()
        keys = table.column("cells").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        units = table.column("unit").combine_chunks()
        lengths, values = units.value_lengths().to_numpy(), units.flatten().to_numpy()
        starts = np.cumsum(lengths) - lengths
        rows = lambda at: values[starts[at][:, None] + np.arange(lengths[at[0]])]
        counts, a, b = np.zeros(len(ids), np.int64), [], []
        edges = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1, append=cell[-1] + 1))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            left, right = start + np.flatnonzero(block[start:end] == low), start + np.flatnonzero(block[start:end] == high)
            if end - start < 2 or not len(left) or not len(right) or len(np.unique(lengths[start:end])) > 1:
                continue
            close = rows(left) @ rows(right).T >= similar
            x, y = np.nonzero(close)
            x, y = left[x], right[y]
            x, y = (x[x < y], y[x < y]) if low == high else (x, y)
            for at in range(0, len(x), 20_000):
                i, j = x[at : at + 20_000], y[at : at + 20_000]
                first = _first_shared(keys[i], keys[j], int(cell[start]))
                np.add.at(counts, i[first], copies[j[first]])
                np.add.at(counts, j[first], copies[i[first]])
            kept = forest(x - start, y - start, end - start)
            a.append(ids[x[kept]])
            b.append(ids[y[kept]])
        some = np.flatnonzero(counts)
        a, b = (np.concatenate([np.empty(0, np.int64), *c]) for c in (a, b))
        none = pa.nulls(len(some), pa.int64())
        return pa.table(
            {
                "a": pa.chunked_array([pa.array(a), pa.array(ids[some])]), "b": pa.chunked_array([pa.array(b), none]),
                "n": pa.chunked_array([pa.nulls(len(a), pa.int64()), pa.array(counts[some])]),
            }
        )

    return members.groupBy("task", "low", "high").applyInArrow(run, "a bigint, b bigint, n bigint")


def link_similar(vectors: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``vec_id, n_links, component_id`` of each row of ``vectors(vec_id, embedding)``.

    Linked vectors have a cosine of at least ``similar``; ``component_id`` is the
    smallest id reachable by links.  A vector that is NULL, empty, zero or has a
    NULL or non-finite component is linked with nothing, and so are vectors of
    different length.  Equal vectors are compared with others once and counted with their number.
    """
    given = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    # Different vectors may share a vec_id, so each class has a key of its own.
    classes = given.where(F.size("embedding") > 0).groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = stage(classes.where("first IS NOT NULL").withColumn("id", F.monotonically_increasing_id()), "vector-classes")
    filed = stage(_filed(classes), "vector-cells")
    placed = filed.select("id", F.explode("cells").alias("cell"))
    sizes = placed.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    shared = placed.distinct().join(sizes, "cell")
    tasks = max(1, filed.count() * TABLES * (NEIGHBOURS + 1) // TASK_VECTORS)
    blocks = F.ceil(F.col("n") / BLOCK_VECTORS).cast("int")
    members = (
        shared.withColumn("blocks", blocks)
        .withColumn("block", F.expr("pmod(xxhash64(id), blocks)").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "id", "cell", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            F.when(F.col("blocks") == 1, F.pmod("cell", F.lit(tasks))).otherwise(F.col("cell")).alias("task"),
        )
        .join(filed, "id")
    )
    found = stage(_compared(members, similar), "vector-links")
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = components(found.where("b IS NOT NULL").select("a", "b"))
    groups = stage(groups.join(classes.select("id", "first"), "id"), "vector-groups")
    groups = groups.join(groups.groupBy("component").agg(F.min("first").alias("smallest")), "component").select("id", "smallest")
    known = (
        classes.join(filed.select("id"), "id").join(counts, "id", "left").join(groups, "id", "left")
        .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("smallest", "first").alias("component_id"))
    )
    return given.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def build_vector_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table; the first vector of each group is kept."""
    found = link_similar(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.withColumn("kept", F.expr("vec_id <=> component_id"))
