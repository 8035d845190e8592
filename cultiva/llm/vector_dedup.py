"""Near-duplicate embeddings by lattice hashing.

Each of several tables projects the vectors at random to eight dimensions and takes the nearest point of the E8 lattice as the
cell.  A vector is compared with those in its own cell and in the neighbouring cells nearest to it.  Equal vectors are one node with a
count, so copies are never paired.  Pairs are verified by cosine in double precision.

At a cosine of 0.93 in 64 dimensions a pair meets in a table with a chance of about one half, so 16 tables miss fewer than one in ten thousand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cultiva.llm.components import components
from cultiva.llm.scratch import written
from cultiva.llm.words import mix

TABLES = 16
PROBES = 16
#: Length of a unit vector in units of the lattice; larger cells find more and compare more.
SCALE = 3.0


def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice."""
    whole = [[(s if k == i else t if k == j else 0) for k in range(8)] for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    half = [s for s in product((0.5, -0.5), repeat=8) if s.count(-0.5) % 2 == 0]
    return np.array([*whole, *half], float)


def nearest_point(y: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row (Conway and Sloane): the better one of D8 and D8 shifted by a half."""

    def even(y: np.ndarray) -> np.ndarray:
        r = np.rint(y)
        odd = np.flatnonzero(r.sum(1) % 2)
        k = np.abs(y - r)[odd].argmax(1)
        r[odd, k] += np.where(y[odd, k] >= r[odd, k], 1, -1)
        return r

    a, b = even(y), even(y - 0.5) + 0.5
    return np.where((((y - a) ** 2).sum(1) <= ((y - b) ** 2).sum(1))[:, None], a, b)


@lru_cache(maxsize=8)
def _projections(dim: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(dim)
    spread = max(dim, 8)
    maps = [np.linalg.qr(rng.normal(size=(spread, 8)))[0][:dim] * np.sqrt(spread / 8) for _ in range(tables)]
    return np.stack(maps) * SCALE, rng.random((tables, 8)) * 2


def cells(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """Hashed cells of unit vectors: for each vector and table its own cell, then the nearest neighbouring ones."""
    maps, shifts = _projections(vectors.shape[1], tables)
    around, factors = _neighbours(), mix(np.arange(1, 9, dtype=np.uint64))
    out = np.empty((len(vectors), tables, 1 + probes), np.uint64)
    with np.errstate(over="ignore"):
        for t in range(tables):
            y = vectors @ maps[t] + shifts[t]
            point = nearest_point(y)
            near = np.argpartition(-((y - point) @ around.T), probes, axis=1)[:, :probes]
            every = np.concatenate((point[:, None], point[:, None] + around[near]), 1)
            doubled = np.rint(every * 2).astype(np.int64).view(np.uint64)
            out[:, t] = mix((doubled * factors).sum(2, dtype=np.uint64) + np.uint64(t + 1))
    return out


def _hashed(tables: int, probes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                sizes = part.column("dim").to_numpy()
                for dim in np.unique(sizes).tolist():
                    rows = part.take(pa.array(np.flatnonzero(sizes == dim)))
                    x = rows.column("embedding").flatten().to_numpy().astype(float).reshape(-1, dim)
                    x = x / np.abs(x).max(1, keepdims=True)
                    x = x / np.sqrt((x * x).sum(1, keepdims=True))
                    with np.errstate(over="ignore"):
                        group = mix(rows.column("label_hash").to_numpy().view(np.uint64) + np.uint64(dim))
                        keys = mix(cells(x, tables, probes) ^ group[:, None, None]).view(np.int64)
                    lists = [
                        pa.ListArray.from_arrays(pa.array(np.arange(0, k.size + 1, k.shape[1], np.int32)), pa.array(k.ravel()))
                        for k in (keys[:, :, 0], keys[:, :, 1:].reshape(len(keys), -1))
                    ]
                    yield pa.RecordBatch.from_arrays([rows.column("node"), *lists], ["node", "own", "near"])

    return run


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (batch.column(c).flatten().to_numpy().astype(float) for c in ("left", "right"))
        first = np.concatenate(([0], np.cumsum(batch.column("dim").to_numpy())[:-1]))
        dots = [np.add.reduceat(x * y, first) for x, y in ((a, b), (a, a), (b, b))]
        yield pa.RecordBatch.from_arrays([batch.column("u"), batch.column("v"), pa.array(dots[0] / np.sqrt(dots[1]) / np.sqrt(dots[2]))], ["u", "v", "cosine"])


def near_vectors(vectors: DataFrame, threshold: float = 0.93, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """Links between embeddings of one label with a cosine of at least ``threshold``.

    ``vectors`` needs ``vec_id, embedding`` and ``label``.  Returns one row per input row: ``vec_id, n_links`` (other rows linked directly),
    ``component_id`` (the smallest vec_id that links reach, its own included) and ``kept`` (whether that is its own).  A null label,
    a null, empty or zero vector, and one with null or non-finite components link with nothing.  Vectors of
    different lengths don't link.  Repeated rows link with each other.
    """
    sound = (
        F.col("label").isNotNull()
        & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    )
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(sound, F.xxhash64("label", "embedding")).alias("node"),
        F.when(sound, F.xxhash64("label")).alias("label_hash"),
        F.when(sound, F.col("embedding")).alias("embedding"),
    )
    known = rows.where("node is not null")
    nodes = written(known.dropDuplicates(["node"]).withColumn("dim", F.size("embedding")).drop("vec_id"), "vectors")
    hashed = written(nodes.mapInArrow(_hashed(tables, probes), "node long, own array<long>, near array<long>"), "lattice-cells")
    own = hashed.select(F.col("node").alias("a"), F.explode("own").alias("cell"))
    near = hashed.select(F.col("node").alias("b"), F.explode(F.concat("own", "near")).alias("cell"))
    pairs = own.join(near, "cell").where("a <> b").select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct()
    left = nodes.select(F.col("node").alias("u"), F.col("embedding").alias("left"), "dim")
    right = nodes.select(F.col("node").alias("v"), F.col("embedding").alias("right"))
    links = written(
        pairs.join(left, "u").join(right, "v").select("u", "v", "dim", "left", "right")
        .mapInArrow(_cosines, "u long, v long, cosine double").where(F.col("cosine") >= threshold),
        "vector-links",
    )
    copies = written(known.groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least")), "vector-copies")
    both = links.select("u", "v").unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = both.join(copies.select(F.col("node").alias("v"), "copies"), "v").groupBy(F.col("u").alias("node")).agg(F.sum("copies").alias("others"))
    labels = components(links.select("u", "v"))
    classes = copies.join(labels, "node", "left").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(least, "component").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    component_id = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(classes, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component_id.alias("component_id"), F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept")
    )
