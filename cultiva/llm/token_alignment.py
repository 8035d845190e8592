"""Align the tokens of two tokenizers on the bytes where tokens of both end.

Two tokenizers agree over long stretches, where token i of one ends with token i + shift of the
other.  The alignment follows such a diagonal: it compares ever longer slices of both end arrays at the
current shift and jumps over those that are equal.  Where they part, it walks to the next common end, which
closes an irregular group and gives the new shift.

Which tokens are linked most often is a question to the whole corpus.  Only tokens of which one ends with the bytes of the other can
be linked, so the table of counts is bounded by the vocabularies (under a million pairs for 50,000 and 32,000 tokens) and is broadcast.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cultiva.llm.scratch import free_word_caches, text_slices, written
from cultiva.llm.wordcache import shared_cache

_WHITE = r"\t-\r \x85\xa0  -     　"
#: A word with what goes before it.  Both tokenizers always cut where a space or a line feed follows other than white space.
UNIT = re.compile(rf"[ \n][{_WHITE}]*[^{_WHITE}]*(?:(?![ \n])[{_WHITE}]+[^{_WHITE}]*)*")

#: How the byte-level tokenizer splits a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of the end arrays in the first comparison at a new shift: eight tokens.
PROBE = 64
#: A worker forgets its words when it holds so many.
CACHE_WORDS = 100_000
#: Words that are encoded in one call.
TOGETHER = 500

ALIGNED = "doc_id long, n_a long, n_b long, groups_sha256 string, links array<int>"


def runs(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[list[int], list[int]]:
    """Tokens that do not end a group, of both sides: all others end together, in order.

    Both arrays rise strictly and have the same last value.
    """
    inner_a: list[int] = []
    inner_b: list[int] = []
    bytes_a, bytes_b = ends_a.astype("<i8").tobytes(), ends_b.astype("<i8").tobytes()
    at_a, at_b = memoryview(bytes_a).cast("q"), memoryview(bytes_b).cast("q")
    size, i, j, step = len(bytes_a), 0, 0, PROBE  # all count bytes of the arrays
    while i < size:
        part_a, part_b = bytes_a[i : i + step], bytes_b[j : j + step]
        if part_a == part_b:
            i, j, step = i + step, j + step, 2 * step
            continue
        differing = int.from_bytes(part_a, "little") ^ int.from_bytes(part_b, "little")
        equal = ((differing & -differing).bit_length() - 1) >> 6  # ends take 64 bits
        a, b, step = (i >> 3) + equal, (j >> 3) + equal, PROBE
        end_a, end_b = at_a[a], at_b[b]
        while end_a != end_b:
            if end_a < end_b:
                inner_a.append(a)
                a += 1
                end_a = at_a[a]
            else:
                inner_b.append(b)
                b += 1
                end_b = at_b[b]
        i, j = (a + 1) << 3, (b + 1) << 3
    return inner_a, inner_b


class TokenPairs:
    """Both tokenizers, what they make of each word seen, and a number for each pair of tokens that can be linked."""

    def __init__(self, byte_path: str, piece_path: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        vocabulary = json.loads(Path(byte_path).read_text())["model"]["vocab"]
        letters = _byte_letters()
        self.bytes_a = [bytes([letters[c] for c in token]) for token in sorted(vocabulary, key=vocabulary.get)]
        # Without special tokens, so that their strings are plain text.  The merges of a byte-level vocabulary follow its ids.
        self.a = tiktoken.Encoding(
            byte_path, pat_str=WORDS, mergeable_ranks={t: i for i, t in enumerate(self.bytes_a)}, special_tokens={}
        )
        self.b = SentencePieceProcessor(model_file=piece_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("\n" in p or re.search("[^▁]▁", p) for p in pieces):
            raise ValueError(f"{piece_path} has pieces that join words")
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.length_a = np.array([len(t) for t in self.bytes_a], np.int64)
        self.length_b = np.array([len(t) for t in self.bytes_b], np.int64)
        self.keys = self._linkable()
        ids_a, ids_b = [str(i) for i in range(len(self.bytes_a))], [str(i) for i in range(len(self.bytes_b))]
        #: Each token as the text of a group writes it: inside its side, or at the end of it.
        self.written = [f"{i}," for i in ids_a] + [f"{i}|" for i in ids_a] + [f"{i}," for i in ids_b] + [f"{i};" for i in ids_b]
        self.blank = self.b.piece_to_id("▁")
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def _linkable(self) -> np.ndarray:
        """``a * len(b) + b`` of all pairs of which one token ends with the other's bytes, sorted."""
        n = len(self.bytes_b)
        by_bytes_a: dict[bytes, list[int]] = {}
        by_bytes_b: dict[bytes, list[int]] = {}
        for tokens, found in ((self.bytes_a, by_bytes_a), (self.bytes_b, by_bytes_b)):
            for i, token in enumerate(tokens):
                found.setdefault(token, []).append(i)
        keys = {a * n + b for a, t in enumerate(self.bytes_a) for k in range(len(t)) for b in by_bytes_b.get(t[k:], ())}
        keys |= {a * n + b for b, t in enumerate(self.bytes_b) for k in range(len(t)) for a in by_bytes_a.get(t[k:], ())}
        return np.array(sorted(keys), np.int64)

    def learn(self, units: set[str]) -> None:
        """Encode the words that are not known yet; ``None`` marks those that a tokenizer does not give back byte by byte."""
        if len(self.known) > CACHE_WORDS:
            self.known = {u: self.known[u] for u in units if u in self.known}
        new = [u for u in units if u not in self.known]
        # White space at the end of a text would join with the next word.
        apart = [u for u in new if u[-1].isspace()]
        new = list(set(new).difference(apart))
        for i in range(0, len(new), TOGETHER):
            self._learn(new[i : i + TOGETHER])
        for unit in apart:
            self._learn([unit])

    def _learn(self, units: list[str]) -> None:
        """Encode words laid end to end and cut the tokens at the words' bytes."""
        text = "".join(units)
        a = np.array(self.a.encode_ordinary(text), np.int32)
        # The piece tokenizer puts a space before a text: it stands for the one that begins most words, and is extra before a line feed.
        b = np.array(self.b.encode(text.removeprefix(" ")) if text != " " else [self.blank], np.int32)
        if text[0] == "\n" and b[0] == self.blank:
            b = b[1:]
        body = text.encode()
        if not (b"".join([self.bytes_a[t] for t in a.tolist()]) == body == b"".join([self.bytes_b[t] for t in b.tolist()])):
            if len(units) == 1:
                self.known[text] = None
            else:
                half = len(units) // 2
                self._learn(units[:half])
                self._learn(units[half:])
            return
        ends = np.cumsum([len(u.encode()) for u in units])
        cut_a = (4 * np.searchsorted(np.cumsum(self.length_a[a]), ends, "right")).tolist()
        cut_b = (4 * np.searchsorted(np.cumsum(self.length_b[b]), ends, "right")).tolist()
        ids_a, ids_b = a.tobytes(), b.tobytes()
        self.known.update(
            {u: (ids_a[i:k], ids_b[j:n]) for u, i, k, j, n in zip(units, [0, *cut_a], cut_a, [0, *cut_b], cut_b, strict=False)}
        )

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Token ids of space + text by both tokenizers, as 32-bit integers; none if either loses a byte or the text is empty."""
        units = [UNIT.findall(" " + t) if t else [] for t in texts]
        self.learn(set().union(*units))
        known, out = self.known, []
        for parts in units:
            found = [known[u] for u in parts]
            if None in found:
                found = []
            out.append((b"".join([f[0] for f in found]), b"".join([f[1] for f in found])))
        return out


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _starts(counts: list[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def _align(paths: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = shared_cache("alignment", "|".join(paths), lambda: TokenPairs(*paths))
        n_a, n_b = len(pairs.bytes_a), len(pairs.bytes_b)
        for batch in text_slices(batches, keep_words=True):
            tokens = pairs.encode(batch.column("text").to_pylist())
            a = np.frombuffer(b"".join([t[0] for t in tokens]), np.int32)
            b = np.frombuffer(b"".join([t[1] for t in tokens]), np.int32)
            from_a, from_b = _starts([len(t[0]) // 4 for t in tokens]), _starts([len(t[1]) // 4 for t in tokens])
            inner_a, inner_b = runs(np.cumsum(pairs.length_a[a]), np.cumsum(pairs.length_b[b]))
            last_a, last_b = np.ones(len(a), bool), np.ones(len(b), bool)
            last_a[inner_a] = last_b[inner_b] = False
            links = np.searchsorted(pairs.keys, a[last_a].astype(np.int64) * n_b + b[last_b]).astype(np.int32)
            # All tokens in the order of the groups: a group's tokens of one side, then those of the other.
            group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
            ends_a, ends_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
            order = np.empty(len(a) + len(b), np.int64)
            if len(a):
                order[np.arange(len(a)) + np.concatenate(([0], ends_b))[group_a]] = a + n_a * last_a
                order[np.arange(len(b)) + ends_a[group_b]] = b + 2 * n_a + n_b * last_b
            order = order.tolist()
            shown = pairs.written
            digests = []
            for lo, hi in zip((from_a + from_b)[:-1].tolist(), (from_a + from_b)[1:].tolist(), strict=True):
                text = "".join([shown[k] for k in order[lo:hi]])[:-1]
                digests.append(hashlib.sha256(text.encode()).hexdigest() if text else "")
            cuts = np.concatenate(([0], np.cumsum(last_a)))[from_a].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(from_a)),
                    pa.array(np.diff(from_b)),
                    pa.array(digests, pa.string()),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(links)),
                ],
                ["doc_id", "n_a", "n_b", "groups_sha256", "links"],
            )

    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    free_word_caches()
    counts = np.zeros(0, np.int64)
    for batch in batches:
        new = np.bincount(batch.column("links").flatten().to_numpy())
        if len(new) > len(counts):
            counts, new = new, counts
        counts[: len(new)] += new
    pair = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(counts[pair])], ["pair", "n"])


def token_alignment(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in each text of ``docs(doc_id, text)``.

    One row per input row: ``doc_id``, the tokens of both (``n_a, n_b``), the groups between common ends (``n_groups``), the links
    (``n_links``: tokens that end together), ``n_best`` (links whose pair is the most frequent one of its piece in all texts, ties included),
    ``count_sum`` (the pairs' counts in all texts, added up over the links) and ``groups_sha256`` (of the groups' token ids).  Both tokenize
    the text with a space before it and take special strings as plain text.  A text that is null or empty, or that a tokenizer
    changes, has no tokens: zeros and an empty string.  Repeated rows and null ids are kept and counted.

    By default the tokenizers are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in $TOKENIZER_DIR.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = (byte_path or os.path.join(folder, "byte_bpe_50k.json"), piece_path or os.path.join(folder, "piece_bpe_32k.model"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    aligned = written(rows.mapInArrow(_align(paths), ALIGNED), "aligned-tokens")
    totals = aligned.select("links").mapInArrow(_count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()

    pairs = TokenPairs(*paths)
    counts = np.zeros(len(pairs.keys), np.int64)
    counts[totals.column("pair").to_numpy()] = totals.column("n").to_numpy()
    piece = pairs.keys % len(pairs.bytes_b)
    highest = np.zeros(len(pairs.bytes_b), np.int64)
    np.maximum.at(highest, piece, counts)
    table = docs.sparkSession.sparkContext.broadcast((counts, counts == highest[piece]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_word_caches()
        counts, best = table.value
        for batch in batches:
            column = batch.column("links")
            links, cuts = column.flatten().to_numpy(), _starts(column.value_lengths().to_numpy())
            sums = [np.concatenate(([0], np.cumsum(v[links], dtype=np.int64)))[cuts] for v in (best, counts)]
            n = pa.array(np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_a"), batch.column("n_b"), n, n, *(pa.array(np.diff(s)) for s in sums), batch.column("groups_sha256")],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    return aligned.mapInArrow(
        look_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
