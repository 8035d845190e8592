"""Intermediate tables in the cluster's shared checkpoint folder, and blocks of texts inside tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cultiva.llm import wordcache
from cultiva.session import scratch_path

BLOCK_BYTES = 4 << 20
#: Tasks that cut texts into Python strings hold about ten bytes for each byte of text, so their blocks are smaller.
WORD_BLOCK_BYTES = 1 << 20


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so later steps never recompute it.

    Written tables survive the loss of executors.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give memory that this process has freed back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def free_word_caches() -> None:
    """Give back the memory that tokenizing tasks left in this worker; tasks without texts call it before they start."""
    wordcache.forget()
    release_memory()


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", keep_words: bool = False, most: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about four megabytes of text, or ``most`` bytes (a longer text stays whole).

    Tokenizing tasks ``keep_words`` from task to task and get one megabyte at a time; in other tasks the worker
    first forgets the words that they left in it.  After the last batch, freed memory goes back to the system, since
    an idle worker stays beside the steps that follow.
    """
    if keep_words:
        release_memory()
    else:
        free_word_caches()
    most = most or (WORD_BLOCK_BYTES if keep_words else BLOCK_BYTES)
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        first, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > most:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += size
        yield batch.slice(first)
    batch = None
    release_memory()
