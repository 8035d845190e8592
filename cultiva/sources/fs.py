"""File-system actions through Hadoop's FileSystem API, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` (which must not exist); True on success."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    return bool(fs.rename(s, d))


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made under a name of its own in the same run; never call it with a given path."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move file ``src`` over ``dst`` in one rename, replacing any earlier file there."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(d.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = overwrite
    fc.rename(s, d, opts)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def match_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the folders that match a glob pattern, from one call."""
    fs, p = _fs(spark, pattern)
    return sorted(st.getPath().toString() for st in fs.globStatus(p) or [] if st.isDirectory())


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        st.getPath().toString() for st in fs.listStatus(p) if st.isFile() and st.getPath().getName().endswith(suffix)
    )
