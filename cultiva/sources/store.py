"""A table store with atomic multi-table commits, built on plain Parquet folders.

Stored tables (``readings``, ``batch_info``, ``batch_phase`` and any
other) are read from an optional read-only base folder plus every committed
change set.  A commit writes each of its tables under a staging folder and
then renames the staging folder into ``_commits/<commit_id>`` in one step,
so readers see all tables of a commit or none.  Committing an id that
already exists does nothing, which makes replays after a restart safe.

Readings are stored in a folder for each calendar day, so a reader that names its days lists and reads no others.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from cultiva.sources import fs
from cultiva.sources.tables import SCHEMAS, table_path


#: Tables stored by the day of a time column.
BY_DAY = {"readings": "ts"}


class TableStore:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commit_ids(self) -> list[str]:
        return fs.list_dirs(self.spark, self.commits_path)

    def has_commit(self, commit_id: str) -> bool:
        return fs.exists(self.spark, f"{self.commits_path}/{commit_id}")

    def _parts(self, name: str) -> list[str]:
        return fs.match_dirs(self.spark, f"{self.commits_path}/*/{name}")

    def _reader(self, schema: str) -> DataFrameReader:
        # Rows hold all their columns, so day folders are only looked through.
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true")

    def read_commit(self, commit_id: str, name: str, schema: str | None = None) -> DataFrame:
        """Rows of ``name`` in one commit (empty when the commit lacks the table)."""
        schema = schema or SCHEMAS[name]
        path = f"{self.commits_path}/{commit_id}/{name}"
        if not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self._reader(schema).parquet(path)

    def read_committed(self, name: str, schema: str | None = None, days: Sequence[dt.date] | None = None) -> DataFrame:
        """Rows of ``name`` added by commits only, of a table stored by day those of ``days`` alone when given."""
        schema = schema or SCHEMAS[name]
        if name in BY_DAY and days is not None:
            parts = self._parts(f"{name}/day={{{','.join(map(str, days))}}}") if days else []
        else:
            parts = self._parts(name)
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self._reader(schema).parquet(*parts)

    def read(self, name: str, schema: str | None = None, days: Sequence[dt.date] | None = None) -> DataFrame:
        """The table: base rows plus committed rows.

        ``days`` narrows a table stored by day to these days: of committed rows only their folders are read, of base rows (which may lie
        in any order) only the files and row groups between the first and the last of them.
        """
        schema = schema or SCHEMAS.get(name)
        out = self.read_committed(name, schema, days)
        if self.base and fs.exists(self.spark, table_path(self.base, name)):
            base = self.spark.read.parquet(table_path(self.base, name)).select(*out.columns)
            if name in BY_DAY and days is not None:
                ts = F.col(BY_DAY[name])
                bounds = [F.lit(t).cast("timestamp_ntz") for t in (f"{min(days)}", f"{max(days)} 23:59:59.999999")] if days else [F.lit(None)] * 2
                base = base.where(ts.between(*bounds) & F.to_date(ts).isin(list(days)))
            out = base.unionByName(out)
        return out

    def commit(self, tables: Mapping[str, DataFrame], commit_id: str | None = None) -> str:
        """Write all ``tables`` as one commit; an existing ``commit_id`` is left untouched."""
        commit_id = commit_id or uuid.uuid4().hex
        target = f"{self.commits_path}/{commit_id}"
        if fs.exists(self.spark, target):
            return commit_id
        staging = f"{self.root}/_staging/{commit_id}-{uuid.uuid4().hex[:8]}"
        for name, df in tables.items():
            if name in BY_DAY:
                df = df.withColumn("day", F.to_date(BY_DAY[name])).repartitionByRange("day", "unit", BY_DAY[name])
                df.write.mode("errorifexists").partitionBy("day").parquet(f"{staging}/{name}")
            else:
                df.write.mode("errorifexists").parquet(f"{staging}/{name}")
        fs.mkdirs(self.spark, self.commits_path)
        if not fs.rename(self.spark, staging, target) and not fs.exists(self.spark, target):
            raise RuntimeError(f"could not commit {staging} as {target}")
        return commit_id
