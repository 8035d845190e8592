"""Near-duplicate texts by an exact Jaccard join on word shingles.

Candidates come from PartEnum signatures (Arasu, Ganti and Kaushik, 2006).
Two sets of similar size that reach the threshold differ in at most k
shingles.  The domain of shingle hashes is partitioned into k // 2 + 1 or more
regions, so some region holds at most one difference.  Each region has two or three
parts; of the ways to choose all parts but one, one is free of differences, and its content
hash is a signature that both sets share.  Sets are compared inside
size bands, so both use the same regions.

Small sets use all regions, in three parts, and are partitioned again with other hashes while too many regions
hold nothing, so no pair is missed.  Of larger sets, by default only the first ``REGIONS`` regions are used, in two parts each: a pair exactly
at the threshold then shares no signature with a chance of about 1e-8, and a more similar pair with far less.  With ``most_regions=None`` sets of
all sizes are treated like small ones, which is exact and takes several times the space for signatures.

A group of sets with one signature is never expanded into pairs.  Each member is
compared with the group's first member; what then still lies in different components is
compared further, unless the triangle inequality of the Jaccard distance rules a link
out.  Before that, sketches rule pairs out: of each set, whether the number of shingles in each of 1024 hash buckets is odd.  Two
sketches differ in no more places than their sets.  The components are therefore those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cultiva.llm.components import components
from cultiva.llm.scratch import text_slices, written
from cultiva.llm.words import mix, shingle_sets, text_block, word_hashes
from cultiva.operators.joins import broadcast_if_small

REGIONS = 20
#: Bits of the sketch that rules out most chance candidates before texts are compared.
SKETCH_BITS = 1024
LEVELS = 12
#: Up to so many row keys a filter on them is broadcast; beyond, it is a shuffled join.
BROADCAST_ROWS = 1_000_000


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Upper ends of consecutive size bands; linked sets lie in one band or in two neighbouring ones."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, (ends[-1] + 1) * 100 // percent))
    return np.array(ends, np.int64)


def _level(values: np.ndarray, sizes: np.ndarray, tags: np.ndarray, regions: np.ndarray, least: int, parts: int, most: int):
    """Signatures of sorted ``values`` of consecutive sets: (set index, signature, strong), and weak regions per set."""
    kept = np.minimum(regions, most)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    slot = ((values >> np.uint64(32)) * (parts * regions[owner]).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    base = np.concatenate(([0], np.cumsum(parts * kept)))
    inside = slot < parts * kept[owner]
    counts = np.bincount((slot + base[owner])[inside], minlength=base[-1])
    ends = np.cumsum(counts)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values[inside]))))
    counts, content = counts.reshape(-1, parts), (sums[ends] - sums[ends - counts]).reshape(-1, parts)
    of = np.repeat(np.arange(len(sizes)), kept)
    number = np.arange(len(of)) - base[of] // parts
    # Every choice of all parts but one.
    held = counts.sum(1, keepdims=True) - counts
    seen = content.sum(1, keepdims=True) - content
    place = mix(tags[of] * np.uint64(1 << 24) + number.astype(np.uint64))[:, None] + np.arange(parts, dtype=np.uint64)
    strong = held >= least
    weak = np.bincount(of, weights=~strong.all(1), minlength=len(sizes)).astype(np.int64)
    return np.repeat(of, parts), mix(seen ^ mix(place)).ravel(), strong.ravel(), weak


def signatures(
    shingles: np.ndarray, sizes: np.ndarray, percent: int, most_regions: int | None = REGIONS
) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of consecutive sorted shingle sets: the index of the set and the signature.

    Any two different sets with 100 * intersection >= percent * union share one; sets that need more than ``most_regions`` regions
    do so but for a chance of about 1e-8 (None: always).
    """
    most = most_regions or int(sizes.max(initial=0)) + 1
    if not len(shingles):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    bands = size_bands(int(sizes.max()) * 2, percent)
    band = np.searchsorted(bands, sizes)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    found, marks = [], []
    with np.errstate(over="ignore"):
        for joint in (0, 1):  # with the sizes of the next band, and of the one before
            which = np.flatnonzero((sizes > 0) & (band >= joint))
            lower = band - joint
            for level in range(LEVELS):
                differ = bands[lower[which]] * (100 - percent) // percent
                which, differ = which[differ > 0], differ[differ > 0]
                if not len(which):
                    break
                regions = differ // 2 + 1
                slack = np.where(regions > most, 0, regions // 8)
                regions = regions + slack
                again = []
                for large in (False, True):
                    chosen = (regions > most) == large
                    one, number = which[chosen], regions[chosen]
                    if not len(one):
                        continue
                    pieces = [shingles[starts[i] : starts[i + 1]] for i in one.tolist()]
                    if level:
                        pieces = [np.sort(mix(p + np.uint64(level * 0x9E3779B97F4A7C1))) for p in pieces]
                    tags = (lower[one] * LEVELS + level).astype(np.uint64)
                    of, value, strong, weak = _level(
                        np.concatenate(pieces), sizes[one], tags, number, 2 if large else 1, 2 if large else 3, most
                    )
                    if large or level < LEVELS - 1:
                        of, value = of[strong], value[strong]
                    found.append(one[of])
                    marks.append(value)
                    if not large:
                        again.append(one[weak > slack[chosen]])
                which = np.concatenate(again) if again else which[:0]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(found), np.concatenate(marks)


def _sets(batch: pa.RecordBatch, width: int):
    hashes, counts = word_hashes(*text_block(batch.column("text")))
    shingles, sizes = shingle_sets(hashes, counts, width)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    with np.errstate(over="ignore"):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))))
        ids = mix(sums[starts[1:]] - sums[starts[:-1]] + sizes.astype(np.uint64)).view(np.int64)
    return shingles, sizes, starts, ids


def _describe(width: int, percent: int, most_regions: int | None):
    """Per document: a row number, its set's size and identity, and the set's signatures (once in a task)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, seen = TaskContext.get().partitionId() << 33, set()
        for batch in text_slices(batches):
            shingles, sizes, starts, ids = _sets(batch, width)
            fresh = np.zeros(len(sizes), bool)
            for i, one in enumerate(ids.tolist()):
                if sizes[i] and one not in seen:
                    seen.add(one)
                    fresh[i] = True
            own = np.where(fresh, sizes, 0)
            of, marks = signatures(shingles[np.repeat(fresh, sizes)], own, percent, most_regions)
            order = np.argsort(of, kind="stable")
            owner = np.repeat(np.arange(len(sizes)), sizes)
            bucket = owner * SKETCH_BITS + (shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
            odd = np.bincount(bucket, minlength=len(sizes) * SKETCH_BITS).astype(np.uint8) & 1
            longs = SKETCH_BITS // 64
            sketch = pa.array(np.packbits(odd).view(np.int64))
            ends = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=len(sizes))))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + len(sizes))),
                    batch.column("doc_id"),
                    pa.array(sizes),
                    pa.array(ids, mask=sizes == 0),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(marks[order].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, (len(sizes) + 1) * longs, longs, np.int32)), sketch),
                ],
                ["row", "doc_id", "n_shingles", "set_id", "marks", "sketch"],
            )
            row += len(sizes)

    return run


def _shingle_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, sizes, starts, ids = _sets(batch, width)
            values = [shingles[starts[i] : starts[i + 1]].tobytes() for i in range(len(sizes))]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(values, pa.binary())], ["set_id", "shingles"])

    return run


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared, total = [], []
        for a, b in zip(batch.column("left"), batch.column("right"), strict=True):
            x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = np.concatenate((x, y))
            both.sort()
            same = int(np.count_nonzero(both[1:] == both[:-1]))
            shared.append(same)
            total.append(len(both) - same)
        yield pa.RecordBatch.from_arrays(
            [batch.column("u"), batch.column("v"), pa.array(shared, pa.int64()), pa.array(total, pa.int64())],
            ["u", "v", "shared", "total"],
        )


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Sizes of the intersection and union of each pair of set ids ``(u, v)``."""
    left = sets.select(F.col("set_id").alias("u"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("v"), F.col("shingles").alias("right"))
    rows = pairs.join(left, "u").join(right, "v").select("u", "v", "left", "right")
    return written(rows.mapInArrow(_overlaps, "u long, v long, shared long, total long"), "overlaps")


def _shingles(docs: DataFrame, known: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """Shingle sets of all sets in ``pairs``, hashed again from one text of each."""
    nodes = pairs.select("u").union(pairs.select("v")).distinct().withColumnRenamed("u", "set_id")
    key = F.coalesce("doc_id", F.lit(-1))
    wanted = written(known.join(nodes, "set_id").groupBy("set_id").agg(F.min(key).alias("key")), "wanted-sets")
    texts = docs.join(broadcast_if_small(wanted.select("key").distinct(), BROADCAST_ROWS), key == F.col("key"), "left_semi")
    sets = texts.select("text").mapInArrow(_shingle_rows(width), "set_id long, shingles binary")
    return written(sets.join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]), "shingle-sets")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, most_regions: int | None = REGIONS) -> DataFrame:
    """Size of each document's shingle set and the component of near-duplicates it belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are
    runs without ASCII white space, A-Z lower-cased; a shingle is
    ``width`` of them (a shorter text has its whole sequence as the one shingle).
    Documents link when 100 * intersection >= percent * union.  Of texts that need more than ``most_regions`` regions, a link
    can be missed with a chance of about 1e-8; None rules that out.

    Returns one row per input row: ``doc_id, n_shingles, component_id``, where
    ``component_id`` is the smallest doc_id reachable by links.  Null or
    wordless texts link with nothing.  Rows with a null doc_id stay, and get
    a null component unless a linked row has an id.  Repeated rows are all returned.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = written(
        docs.mapInArrow(
            _describe(width, percent, most_regions), "row long, doc_id long, n_shingles long, set_id long, marks array<long>, sketch array<long>"
        ),
        "shingle-signatures",
    )
    known = rows.where("set_id is not null")
    marks = known.select("row", F.explode("marks").alias("mark"))
    first = marks.groupBy("mark").agg(F.min("row").alias("lead"), F.count("*").alias("n")).where("n > 1")
    groups = marks.join(first.select("mark", "lead"), "mark").where("row <> lead")
    # One row number per set: copies from different tasks are one node of the graph.
    name = known.select("row", "set_id")
    groups = (
        groups.groupBy("row", "lead")
        .agg(F.collect_list("mark").alias("marks"))
        .join(name.select("row", F.col("set_id").alias("u")), "row")
        .join(name.select(F.col("row").alias("lead"), F.col("set_id").alias("v")), "lead")
        .where("u <> v")
        .select("u", "v", "marks")
    )
    groups = written(groups, "signature-groups")
    shapes = written(
        known.join(groups.select("u").union(groups.select("v")).distinct().withColumnRenamed("u", "set_id"), "set_id")
        .groupBy("set_id").agg(F.any_value("n_shingles").alias("size"), F.any_value("sketch").alias("sketch")),
        "sketches",
    )
    stars = _possible(groups.select("u", "v").distinct(), shapes, percent)
    sets = _shingles(docs, known, stars, width)
    linked = F.col("shared") * 100 >= F.col("total") * percent

    # First each set with one other, then what is still apart.
    tested = _compare(stars.groupBy("u").agg(F.min("v").alias("v")), sets)
    labels = components(tested.where(linked).select("u", "v"))
    apart = _apart(stars, labels).join(tested, ["u", "v"], "left_anti")
    tested = written(tested.unionByName(_compare(apart.select("u", "v"), sets)), "tested")
    labels = components(tested.where(linked).select("u", "v"))
    rest = _unsettled(groups, tested, labels, shapes, percent)
    rest = written(rest.join(tested, ["u", "v"], "left_anti"), "unsettled-pairs")
    more = _compare(rest, _shingles(docs, known, rest, width))
    labels = components(tested.unionByName(more).where(linked).select("u", "v"))

    # Only sets that have a copy or a link can belong to another document's component.
    named = known.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "row", "doc_id", F.coalesce("component", "set_id").alias("component")
    )
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")).where("n > 1")
    found = named.join(least, "component").select("row", "component_id")
    return rows.join(found, "row", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """``pairs(u, v, ...)`` whose ends lie in different components, with both components."""
    a = labels.select(F.col("node").alias("u"), F.col("component").alias("cu"))
    b = labels.select(F.col("node").alias("v"), F.col("component").alias("cv"))
    return (
        pairs.join(a, "u", "left")
        .join(b, "v", "left")
        .withColumns({"cu": F.coalesce("cu", "u"), "cv": F.coalesce("cv", "v")})
        .where("cu <> cv")
    )


def _near(a: str, b: str, percent: int) -> Column:
    """False if sizes and sketches of two sets show that they differ too much to link."""
    differ = sum((F.bit_count(F.col(f"sketch_{a}")[i].bitwiseXOR(F.col(f"sketch_{b}")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    most = (F.col(f"size_{a}") + F.col(f"size_{b}")) * (100 - percent)
    return (F.abs(F.col(f"size_{a}") - F.col(f"size_{b}")) * (100 + percent) <= most) & (differ * (100 + percent) <= most)


def _shape(shapes: DataFrame, node: str) -> DataFrame:
    return shapes.select(F.col("set_id").alias(node), F.col("size").alias(f"size_{node}"), F.col("sketch").alias(f"sketch_{node}"))


def _possible(pairs: DataFrame, shapes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(u, v)`` that sketches don't rule out."""
    rows = pairs.join(_shape(shapes, "u"), "u").join(_shape(shapes, "v"), "v")
    return written(rows.where(_near("u", "v", percent)).select("u", "v"), "star-pairs")


def _unsettled(groups: DataFrame, tested: DataFrame, labels: DataFrame, shapes: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a signature and may still join two components.

    Each has a member that lies apart from the first of its group.  A pair is ruled out when the
    members' distances to that first one differ by more than a link allows.
    """
    label = labels.select(F.col("node").alias("u"), F.col("component").alias("cu"))
    distance = tested.select("u", "v", (1 - F.col("shared") / F.col("total")).alias("far"))
    loose = (
        _apart(groups, labels)
        .join(distance, ["u", "v"], "left")
        .withColumnsRenamed({"u": "x", "v": "lead", "cu": "cx", "far": "fx"})
        .join(_shape(shapes, "x"), "x")
        .select(F.explode("marks").alias("mark"), "lead", "x", "cx", "fx", "size_x", "sketch_x")
    )
    members = (
        groups.join(label, "u", "left")
        .join(distance, ["u", "v"], "left")
        .select(F.col("u").alias("y"), F.col("v").alias("lead"), F.coalesce("cu", "u").alias("cy"), F.col("far").alias("fy"), "marks")
        .join(_shape(shapes, "y"), "y")
        .select(F.explode("marks").alias("mark"), "lead", "y", "cy", "fy", "size_y", "sketch_y")
    )
    most = 1 - percent / 100 + 1e-9
    apart = F.coalesce(F.abs(F.col("fx") - F.col("fy")) > most, F.lit(False))
    return (
        loose.join(members, ["mark", "lead"])
        .where((F.col("cx") != F.col("cy")) & ~apart & _near("x", "y", percent))
        .select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v"))
        .distinct()
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` but for all near-duplicates except one of each group, the one with the smallest doc_id.

    Rows with equal doc_id and text count once.  Rows without a doc_id stay.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), width, percent)
    gone = written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-duplicate-ids")
    twice = written(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    left = docs.join(broadcast_if_small(gone, BROADCAST_ROWS), "doc_id", "left_anti")
    twice = broadcast_if_small(twice, BROADCAST_ROWS)
    repeated = left.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(twice, "doc_id", "left_anti").select(*docs.columns).unionAll(repeated.select(*docs.columns))
