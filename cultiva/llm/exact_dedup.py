"""Group identical texts by names that cannot collide.

Texts are cut into blocks of a fixed size.  Sorting all blocks gives every distinct one an integer
name; then adjacent names are paired and the pairs are named in the same way, until each document has
one name.  Two documents end with the same name on the same level exactly when their texts are equal; no hash
decides anything.

The blocks are sorted by a digest, their bytes and their row, so the copies of a frequent block lie in many
tasks.  Each task numbers its own blocks; blocks at the ends of tasks, which others may hold too, take the smallest of their numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cultiva.llm.scratch import written

BLOCK_BYTES = 4096
#: Groups that hold more than one row in so many are joined by broadcast; there are at most as many of them.
HEAVY_SHARE = 10_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())


def _ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct values of a partition that is sorted by ``digest`` and value.

    The values of its first and last digest follow in rows of their own, since other partitions may have them too.
    """
    base = TaskContext.get().partitionId() << 40
    columns: list[str] = []
    first = digest = last = None
    head: list[tuple] = []
    tail: list[tuple] = []
    rank = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        values, digests = batch.column("value"), batch.column("digest").to_numpy()
        columns = columns or [n for n in batch.schema.names if n not in ("value", "digest")]
        if first is None:
            first, empty = digests[0], [pa.nulls(0, batch.column(n).type) for n in columns]
        before = pa.concat_arrays([pa.array([last], values.type), values[:-1]])
        new = pc.fill_null(pc.not_equal(values, before), True).to_numpy(zero_copy_only=False)
        names = base + rank + np.cumsum(new)
        if digests[-1] != digest:
            digest, tail = digests[-1], []
        for ends, kept in ((first, head), (digest, tail)):
            kept += [(int(names[i]), values[i].as_py()) for i in np.flatnonzero(new & (digests == ends))]
        rank, last = int(names[-1]) - base, values[-1].as_py()
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in columns), pa.array(names), pa.nulls(len(batch), values.type)], [*columns, "name", "shared"]
        )
    if first is not None:
        ends = sorted({*head, *tail})
        none = [pa.nulls(len(ends), column.type) for column in empty]
        names, values = pa.array([n for n, _ in ends], pa.int64()), pa.array([v for _, v in ends], pa.binary())
        yield pa.RecordBatch.from_arrays([*none, names, values], [*columns, "name", "shared"])


def named(blocks: DataFrame) -> DataFrame:
    """``blocks`` with an integer ``name`` in place of the binary ``value``: equal names for equal values only.

    ``row`` spreads the copies of one value over tasks.  Partitions are cut by a short digest, so that the cut points stay small; values
    are told apart by all their bytes.
    """
    kept = [f for f in blocks.schema.fields if f.name != "value"]
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "name long, shared binary"])
    in_order = (
        blocks.withColumn("digest", F.xxhash64("value")).repartitionByRange("digest", "row").sortWithinPartitions("digest", "value")
    )
    numbered = written(in_order.mapInArrow(_ranks, schema), "numbered-blocks")
    # A value that partitions share has a number in each; the smallest is its name.  At most a few rows for each partition.
    ends = numbered.where("shared is not null").select("name", "shared")
    names = ends.groupBy("shared").agg(F.min("name").alias("least"), F.collect_set("name").alias("names"))
    renamed = names.select("least", F.explode("names").alias("name")).where("name <> least")
    return (
        numbered.where("shared is null")
        .join(F.broadcast(renamed), "name", "left")
        .select(*[f.name for f in kept], F.coalesce("least", "name").alias("name"))
    )


def _pairs(names: DataFrame) -> DataFrame:
    """Adjacent names of each document as one binary value; a last one without a partner stands alone."""
    even = F.pmod("at", F.lit(2)) == 0
    pairs = names.groupBy("row", (F.col("at") / 2).cast("long").alias("at"), "blocks").agg(
        F.max(F.when(even, F.col("name"))).alias("left"), F.max(F.when(~even, F.col("name"))).alias("right")
    )

    def digits(name: str) -> Column:
        return F.lpad(F.hex(name), 16, "0")

    value = F.unhex(F.concat(digits("left"), F.coalesce(digits("right"), F.lit(""))))
    return pairs.select("row", "at", F.ceil(F.col("blocks") / 2).cast("long").alias("blocks"), value.alias("value"))


def identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``row, doc_id, text_sha256, level, name``.

    ``level`` and ``name`` are equal for two rows exactly when their texts are, but for the case of A-Z.
    """
    body = F.col("body").cast("binary")
    last = F.floor(F.greatest(F.octet_length("body") - 1, F.lit(0)) / block_bytes).cast("int")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), _normalised(F.col("text")).alias("body")
    )
    blocks = rows.select(
        "row",
        "doc_id",
        F.sha2("body", 256).alias("text_sha256"),
        (last + 1).cast("long").alias("blocks"),
        F.posexplode(F.transform(F.sequence(F.lit(0), last), lambda i: F.substr(body, i * block_bytes + 1, F.lit(block_bytes)))).alias("at", "value"),
    ).select(
        "row",
        F.col("at").cast("long").alias("at"),
        "blocks",
        F.when(F.col("at") == 0, F.col("doc_id")).alias("doc_id"),
        F.when(F.col("at") == 0, F.col("text_sha256")).alias("text_sha256"),
        "value",
    )
    names = named(blocks)
    heads = names.where("at = 0")
    done = heads.where("blocks = 1").select("row", "doc_id", "text_sha256", F.lit(0).alias("level"), "name")
    left = names.agg(F.max("blocks")).first()[0] or 1
    names = names.where("blocks > 1").select("row", "at", "blocks", "name")
    level, long_texts = 0, None
    while left > 1:
        level, left = level + 1, -(-left // 2)
        names = named(_pairs(names))
        whole = names.where("blocks = 1").select("row", F.lit(level).alias("level"), "name")
        long_texts = whole if long_texts is None else long_texts.unionAll(whole)
        names = names.where("blocks > 1")
    if long_texts is None:
        return done
    return done.unionAll(heads.drop("name").join(long_texts, "row").select("row", "doc_id", "text_sha256", "level", "name"))


def copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The group of equal texts that each row of ``docs(doc_id, text)`` is in, and whether it stays.

    One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.  Texts are equal when they are identical after
    lower-casing A-Z; a null text counts as empty.  Of a group the row with the largest doc_id stays (``keep_id``), of
    repeated rows one.  Rows without a doc_id come after all others.  Other columns are ignored.
    """
    rows = written(identities(docs.select("doc_id", "text"), block_bytes), "text-names")
    key = ["level", "name"]
    groups = written(
        rows.groupBy(*key).agg(F.max(F.struct("doc_id", "row")).alias("keeper"), F.count("*").alias("group_size")), "text-groups"
    )
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    heavy = groups.where(F.col("group_size") > total / HEAVY_SHARE)
    light = groups.where(F.col("group_size") <= total / HEAVY_SHARE)
    split = rows.join(F.broadcast(heavy), key, "left")
    found = split.where("group_size is not null")
    rest = split.where("group_size is null").drop("keeper", "group_size").join(light, key)
    return found.unionByName(rest).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with one row of each group of equal texts (see ``copies``), all its columns unchanged."""
    own = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"),
        F.col("doc_id").cast("long").alias("id"),
        F.sha2(_normalised(F.col("text")), 256).alias("sha"),
    )
    stays = copies(docs, block_bytes).where("kept").select(F.col("doc_id").alias("keep_id"), "text_sha256")
    same = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("sha") == F.col("text_sha256"))
    return own.join(stays, same, "left_semi").dropDuplicates(["id", "sha"]).select("own.*")
