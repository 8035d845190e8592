"""Find licence notices in texts by diagonal voting.

Rolling hashes of every two consecutive words are joined to the places where the templates have them.  Matches of one
template at the same offset, text position minus template position, lie on a diagonal.  A short phrase is there if
its diagonal is complete.  A long notice may have words added or missing, so neighbouring diagonals are merged.  Where their votes
suffice, the stretch is verified: only different places of the notice that the text has in the notice's order count towards its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cultiva.llm.scratch import text_slices
from cultiva.llm.words import mix, text_block, word_hashes

#: Phrases that name a licence: all their words stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening words of the notices that authors put into their files.
NOTICES = {
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "apache-notice": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "cc-notice": "This work is licensed under a Creative Commons Attribution",
    "reserved": "All rights reserved",
}

#: Diagonals so far apart, in words, count as one; share of a notice's pairs that must match.
DRIFT = 8
COVER = 0.7

_INSIDE = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hashes of two consecutive words of consecutive texts, and each text's number of words.

    The last word of a text has a hash of its own kind, which matches nothing.
    """
    hashes, counts = word_hashes(*text_block(texts), inside=_INSIDE)
    with np.errstate(over="ignore"):
        following = np.append(hashes[1:], np.uint64(0)) if len(hashes) else hashes
        ends = np.cumsum(counts)[counts > 0] - 1
        following = following.copy()
        following[ends] = 0
        return mix(hashes * np.uint64(3) + mix(following)).view(np.int64), counts


def templates(spark: SparkSession) -> DataFrame:
    """Word-pair hashes of the phrases and notices with their places: a few hundred rows."""
    rows = []
    for number, (text, label) in enumerate([*PHRASES.items(), *((t, n) for n, t in NOTICES.items())]):
        hashes, counts = _pairs(pa.array([text]))
        pairs = int(counts[0]) - 1
        rows += [(int(h), number, label, place, pairs, text in PHRASES) for place, h in enumerate(hashes[:pairs])]
    return spark.createDataFrame(rows, "pair long, template int, label string, place int, pairs int, phrase boolean")


def _rolling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = 0
    for batch in text_slices(batches):
        hashes, counts = _pairs(batch.column("text"))
        ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.arange(row, row + len(counts))), pa.array(counts), pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes))],
            ["doc_id", "row", "n_words", "hashes"],
        )
        row += len(counts)


def _in_order(diagonals: Column, pairs: Column) -> Column:
    """Most places of a template that a text has one after the other, from the places matched on each diagonal."""
    matches = F.flatten(
        F.transform(
            diagonals,
            lambda d: F.transform(
                F.filter(F.sequence(F.lit(0), pairs - 1), lambda place: F.getbit(d["places"], place) == 1),
                lambda place: F.struct((d["diagonal"] + place).alias("at"), (-place).alias("back")),
            ),
        )
    )
    # Element i: the longest row so far that ends before place i.  Places matched by the same words come last first, so they don't add up.
    longest = F.aggregate(
        F.array_sort(matches),
        F.array_repeat(F.lit(0), pairs + 1),
        lambda rows, m: F.transform(rows, lambda n, i: F.when(i > -m["back"], F.greatest(n, F.get(rows, -m["back"]) + 1)).otherwise(n)),
    )
    return F.get(longest, pairs)


def _labels(which: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")


def licence_labels(docs: DataFrame) -> DataFrame:
    """Licences named or granted in each text of ``docs(doc_id, text)``.

    Words are runs of ASCII letters and digits and of other characters beyond ASCII, A-Z lower-cased.  One row per
    input row: ``doc_id, n_words``, ``n_base`` (places of the phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start; null without any), ``base_labels``, ``labels`` (with those of the notices) and
    ``score`` (the best match: 1 for a phrase or a whole notice, 0 for none).  A null text counts as empty; repeated rows and null ids are kept.
    """
    found = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_rolling, "doc_id long, row long, n_words long, hashes array<long>")
        .withColumn("part", F.spark_partition_id())
        .select("part", "row", "doc_id", "n_words", F.posexplode_outer("hashes").alias("at", "pair"))
        .join(F.broadcast(templates(docs.sparkSession)), "pair", "left")
        .withColumn("diagonal", F.col("at") - F.col("place"))
    )
    document = ["part", "row", "doc_id", "n_words"]
    template = ["template", "label", "pairs", "phrase"]
    # The matched places of a diagonal are the bits of a number; templates have fewer than 64 pairs.
    votes = found.groupBy(*document, *template, "diagonal").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"))
    # A phrase needs its whole diagonal; a notice takes the diagonals of one stretch of the text together.
    near = F.when(F.col("phrase"), F.col("diagonal")).otherwise(F.floor(F.col("diagonal") / DRIFT))
    spans = votes.withColumn("near", F.explode(F.when(F.col("phrase") | F.col("phrase").isNull(), F.array(near)).otherwise(F.array(near, near + 1))))
    spans = (
        spans.groupBy(*document, *template, "near")
        .agg(F.sum(F.bit_count("places")).alias("votes"), F.collect_list(F.struct("diagonal", "places")).alias("diagonals"))
        .withColumn("cover", F.when(F.col("votes") >= COVER * F.col("pairs"), _in_order(F.col("diagonals"), F.col("pairs")) / F.col("pairs")))
        .withColumn("hit", F.col("cover") >= F.when(F.col("phrase"), 1.0).otherwise(COVER))
    )
    base = F.col("hit") & F.col("phrase")
    return (
        spans.groupBy(*document)
        .agg(
            F.count(F.when(base, 1)).alias("n_base"),
            F.min(F.when(base, F.col("near"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("near"))).cast("long").alias("last_word"),
            _labels(base).alias("base_labels"),
            _labels(F.col("hit")).alias("labels"),
            F.coalesce(F.max(F.when(F.col("hit"), F.col("cover"))), F.lit(0.0)).alias("score"),
        )
        .drop("part", "row")
    )
