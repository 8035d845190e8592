"""Drop lines that many documents repeat, with levelled sorted runs of line hashes.

Documents come in batches.  Each batch is merge-joined with the runs of all earlier ones: lines that no run holds
become the batch's own sorted run, and lines that are known already are noted as repeats.  When a level holds ``FANOUT`` runs
they are merged into one run of the next level, so after n batches about log(n) runs are left to join with.  No line is in two runs, so
the lines that many documents share are found among the repeats, without another pass over all runs.

The runs lie in a folder.  A later call that is given the same folder goes on from there.

Only DataFrame expressions are used.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cultiva.llm.scratch import written
from cultiva.session import scratch_path
from cultiva.sources import fs

MIN_CHARS = 40
MIN_DOCS = 5
FANOUT = 4
BATCHES = 6

_WHITE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NO_ID = -(1 << 63)


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(_WHITE)), _UPPER, _UPPER.lower())


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def long_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Position and 128-bit key hash of every line whose key has at least ``min_chars`` code points."""
    rows = docs.select(
        F.coalesce(F.col("doc_id"), F.lit(_NO_ID)).alias("doc"),
        F.xxhash64("text").alias("text_hash"),
        F.posexplode(_lines(F.col("text"))).alias("at", "line"),
    )
    return (
        rows.where(F.length("line") >= min_chars)
        .select("doc", "text_hash", "at", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc", "text_hash", "at", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2"))
    )


class LineRuns:
    """Sorted runs of line hashes in ``folder``: ``k1, k2, docs, keeper, before, known``.

    Rows with ``known = 0`` are the run: each line where it came first, with the number of documents that hold it there and the largest doc_id
    of them.  Rows with ``known = 1`` are repeats: lines of an earlier run (which has ``before`` documents) that came again.

    A run is named by its first and last batch and appears by one rename, so a stopped call leaves the folder as it was after the
    last whole batch.
    """

    SCHEMA = "k1 long, k2 long, docs long, keeper long, before long, known int"

    def __init__(self, spark: SparkSession, folder: str, fanout: int = FANOUT):
        self.spark, self.folder, self.fanout = spark, folder.rstrip("/"), fanout
        found = [tuple(map(int, name.split("-")[1:])) for name in fs.list_dirs(spark, self.folder) if name.startswith("run-")]
        self.runs: list[tuple[int, int]] = []
        while rest := [run for run in found if run[0] == self.batches]:
            self.runs.append(max(rest))  # a merged run replaces those it was made of

    @property
    def batches(self) -> int:
        """Number of batches that the runs hold."""
        return self.runs[-1][1] + 1 if self.runs else 0

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``lines(doc, k1, k2)``.  A document's lines must all come in one batch, and once."""
        once = lines.groupBy("k1", "k2", "doc").agg(F.lit(1).alias("one"))
        batch = once.groupBy("k1", "k2").agg(F.count("*").alias("docs"), F.max("doc").alias("keeper"))
        if self.runs:
            seen = self._read(self.runs, known=0).select("k1", "k2", F.col("docs").alias("before"), F.col("keeper").alias("earlier"))
            batch = batch.join(seen.hint("merge"), ["k1", "k2"], "left")
        else:
            batch = batch.withColumns({"before": F.lit(None).cast("long"), "earlier": F.lit(None).cast("long")})
        self._store(
            batch.select(
                "k1",
                "k2",
                "docs",
                F.greatest("keeper", "earlier").alias("keeper"),
                F.coalesce("before", F.lit(0)).alias("before"),
                F.col("before").isNotNull().cast("int").alias("known"),
            ),
            (self.batches, self.batches),
        )
        while self._is_full():
            self._merge(self.runs[-self.fanout :])

    def repeated(self, min_docs: int) -> DataFrame:
        """``k1, k2, keeper`` of the lines that at least ``min_docs`` documents hold; ``keeper`` is the largest doc_id of them."""
        often = self._read(self.runs, known=0).where(F.col("docs") >= min_docs)
        often = often.select("k1", "k2", F.lit(0).alias("docs"), "keeper", F.col("docs").alias("before"))
        again = self._read(self.runs, known=1).select(often.columns)
        total = F.sum("docs") + F.max("before")
        return (
            often.unionAll(again)
            .groupBy("k1", "k2")
            .agg(total.alias("docs"), F.max("keeper").alias("keeper"))
            .where(F.col("docs") >= min_docs)
            .select("k1", "k2", "keeper")
        )

    def _path(self, run: tuple[int, int]) -> str:
        return f"{self.folder}/run-{run[0]:06}-{run[1]:06}"

    def _read(self, runs: list[tuple[int, int]], known: int) -> DataFrame:
        parts = [self.spark.read.schema(self.SCHEMA).parquet(self._path(run)) for run in runs]
        empty = self.spark.createDataFrame([], self.SCHEMA)
        return reduce(DataFrame.unionAll, parts or [empty]).where(F.col("known") == known)

    def _store(self, rows: DataFrame, run: tuple[int, int]) -> None:
        made = f"{self.folder}/made-{uuid.uuid4().hex}"
        rows.sortWithinPartitions("known", "k1", "k2").write.partitionBy("known").parquet(made)
        if fs.exists(self.spark, self._path(run)) or not fs.rename(self.spark, made, self._path(run)):
            raise RuntimeError(f"{self._path(run)} was written by another call")
        self.runs = [r for r in self.runs if r[0] < run[0]] + [run]

    def _is_full(self) -> bool:
        last = self.runs[-self.fanout :]
        return len(last) == self.fanout and len({end - start for start, end in last}) == 1

    def _merge(self, runs: list[tuple[int, int]]) -> None:
        """Make one run of several.  Their lines differ; repeats of one line are added up."""
        again = (
            self._read(runs, known=1)
            .groupBy("k1", "k2")
            .agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"), F.max("before").alias("before"), F.lit(1).alias("known"))
        )
        self._store(self._read(runs, known=0).repartition("k1", "k2").unionAll(again), (runs[0][0], runs[-1][1]))


def _kept_lines(docs: DataFrame, batches: int, min_docs: int, min_chars: int, folder: str | None) -> DataFrame:
    """``docs`` with ``all_lines`` and ``kept`` (an array of the lines that stay)."""
    lines = written(long_lines(docs, min_chars), "line-hashes")
    runs = LineRuns(docs.sparkSession, folder or scratch_path(docs.sparkSession, "line-runs"))
    for i in range(batches):
        runs.add(lines.where(F.pmod(F.hash("doc"), F.lit(batches)) == i))
    repeated = written(runs.repeated(min_docs), "repeated-lines")
    dropped = (
        lines.join(repeated, ["k1", "k2"])
        .where(F.col("doc") != F.col("keeper"))
        .groupBy("doc", "text_hash")
        .agg(F.collect_set("at").alias("dropped"))
    )
    keyed = docs.withColumns({"doc": F.coalesce("doc_id", F.lit(_NO_ID)), "text_hash": F.xxhash64("text")})
    return (
        keyed.join(dropped, ["doc", "text_hash"], "left")
        .withColumn("all_lines", _lines(F.col("text")))
        .withColumn(
            "kept",
            F.when(F.col("dropped").isNull(), F.col("all_lines")).otherwise(
                F.transform(
                    F.array_except(F.sequence(F.lit(0), F.size("all_lines") - 1), "dropped"),
                    lambda i: F.get(F.col("all_lines"), i),
                )
            ),
        )
    )


def line_report(
    docs: DataFrame, batches: int = BATCHES, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, folder: str | None = None
) -> DataFrame:
    """Lines of each document, how many are dropped, and the SHA-256 of what stays.

    ``docs`` needs ``doc_id, text``; other columns are ignored.  A line found (by its key) in at least ``min_docs`` documents stays only
    in the one with the largest doc_id, there as often as it occurs.  Shorter lines always stay.  A null or empty text is one empty line.
    Repeated rows of a document count once and are all returned; rows without a doc_id count as one document, the smallest.

    With a ``folder``, documents of earlier calls with it count too, and these are added for later ones.  Each document must come once.
    """
    rows = _kept_lines(docs.select("doc_id", "text"), batches, min_docs, min_chars, folder)
    return rows.select(
        "doc_id",
        F.size("all_lines").cast("long").alias("n_lines"),
        (F.size("all_lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"),
    )


def drop_repeated_lines(
    docs: DataFrame, batches: int = BATCHES, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, folder: str | None = None
) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; documents of which nothing is left go, empty ones stay.

    ``folder`` keeps the line hashes for later documents, as in ``line_report``.
    """
    own = docs.withColumnsRenamed({c: f"own_{c}" for c in docs.columns if c not in ("doc_id", "text")})
    rows = _kept_lines(own, batches, min_docs, min_chars, folder)
    rows = rows.where((F.size("kept") > 0) | F.col("dropped").isNull())
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n"))
    return rows.withColumn("text", text).select(
        *[F.col(c if c in ("doc_id", "text") else f"own_{c}").alias(c) for c in docs.columns]
    )
