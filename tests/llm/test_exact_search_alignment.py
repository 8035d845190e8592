"""Equal texts, ranked search and token alignment against plain Python on small made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cultiva.llm.exact_dedup import copies, without_copies
from cultiva.llm.lexical_search import search
from cultiva.llm.token_alignment import TokenPairs, runs, token_alignment
from tests.llm.odd_texts import SCHEMA, rows, sentences

LOWER = {c: c + 32 for c in range(65, 91)}
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("operator", [copies, without_copies, token_alignment])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).isEmpty()


@pytest.mark.parametrize("block_bytes", [7, 4096])
def test_copies_match_equal_texts(docs, block_bytes):
    data = rows()
    texts = [(r[1] or "").translate(LOWER) for r in data]
    size, keep = Counter(texts), defaultdict(lambda: -1)
    for r, t in zip(data, texts, strict=True):
        keep[t] = max(keep[t], -1 if r[0] is None else r[0])
    got = copies(docs, block_bytes).collect()
    want = Counter((r[0], keep[t], size[t], hashlib.sha256(t.encode()).hexdigest()) for r, t in zip(data, texts, strict=True))
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    kept = [r for r in got if r["kept"]]
    assert sorted(r["keep_id"] for r in kept) == sorted(keep.values())
    assert all(r["doc_id"] == r["keep_id"] for r in kept)


def test_blocks_that_differ_in_place_or_number_only(spark):
    texts = ["aabb", "bbaa", "aa", "aab", "aabbaa", "aabbaabb", "aabbaabbaabb", "AABB", "aa\0", "aa\0\0"]
    got = copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2).collect()
    assert {r["doc_id"]: r["group_size"] for r in got} == {i: 2 if t.lower() == "aabb" else 1 for i, t in enumerate(texts)}


def test_without_copies_keeps_columns(docs):
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert Counter((r[1] or "").translate(LOWER) for r in kept.collect()) == Counter({(r[1] or "").translate(LOWER) for r in rows()})


def _ranking(data, items, top):
    terms = [Counter(re.findall(TERM, (r[1] or "").translate(LOWER))) for r in data]
    n = [sum(t.values()) for t in terms]
    docs, words, df = sum(x > 0 for x in n), sum(n), Counter(t for c in terms for t in c)
    for item_id, text in items:
        scores = []
        for r, c, size in zip(data, terms, n, strict=True):
            m = 100 - 25 + (25 * size * docs) // max(words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
                for t in re.findall(TERM, (text or "").translate(LOWER))
                if t in c
            )
            if score > 0:
                scores.append((-score, r[0] is None, r[0] or 0))
        for rank, (score, no_id, doc_id) in enumerate(sorted(scores)[:top], 1):
            yield item_id, rank, None if no_id else doc_id, -score


@pytest.mark.parametrize("shard_postings", [10, 4_000_000])
def test_search_matches_every_document_scored(spark, shard_postings):
    data = rows() + [(100 + i, sentences(100 + i, 1 + i % 7), "a", None, None) for i in range(400)]
    items = [(i, sentences(i, 2)) for i in range(12)]
    items += [(20, None), (21, ""), (22, "no such terms"), (23, "THE mit the licence é"), (24, "river1 " * 40 + "stone2")]
    found = search(spark.createDataFrame(data, SCHEMA).repartition(2), spark.createDataFrame(items, "item_id long, text string"), 5, shard_postings)
    assert sorted(found.collect(), key=str) == sorted(_ranking(data, items, 5), key=str)


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert search(docs.limit(0), items).isEmpty()
    assert search(docs, items.limit(0)).isEmpty()


def test_runs_find_every_common_end():
    rng = random.Random(5)
    for _ in range(300):
        size = rng.randrange(1, 400)
        share = rng.choice([0.02, 0.5, 0.98])
        a, b = ([i for i in range(1, size) if rng.random() < share] + [size] for _ in range(2))
        inner_a, inner_b = runs(np.array(a), np.array(b))
        common = sorted(set(a) & set(b))
        assert [e for i, e in enumerate(a) if i not in set(inner_a)] == common
        assert [e for i, e in enumerate(b) if i not in set(inner_b)] == common


class _Whole:
    """Both tokenizers on whole texts."""

    def __init__(self, paths):
        self.a = Tokenizer.from_file(paths[0])
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=paths[1])
        self.pairs = TokenPairs(*paths)

    def __call__(self, text):
        a = self.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = self.b.encode(text) if text else []
        bodies = b"".join(self.pairs.bytes_a[t] for t in a), b"".join(self.pairs.bytes_b[t] for t in b)
        return (a, b) if text and bodies[0] == bodies[1] == (" " + text).encode() else ([], [])


def test_words_encode_as_in_whole_texts(paths):
    whole, rng = _Whole(paths), random.Random(3)
    parts = list("abcdeéßİıñç文字日本한국где اب😀👍🏽\n\n\n\t\r\r      \x1c\x85\xa0　▁.,;:!?'\"(){}<>|0123")
    parts += ["'s", " the", "  ", "<|endoftext|>", "<s>", "<0x41>", "\r\n", ";\r", "̇", "‍", "ing", "\n  ", "   \n", "//"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(5000)]
    for text, (a, b) in zip(texts, whole.pairs.encode(texts), strict=True):
        assert (np.frombuffer(a, np.int32).tolist(), np.frombuffer(b, np.int32).tolist()) == whole(text), text


def test_alignment_matches_common_ends(docs, paths):
    whole, data = _Whole(paths), rows()
    pairs, shown, links = whole.pairs, [], []
    for row in data:
        a, b = whole(row[1])
        ends = [np.cumsum([len(table[t]) for t in ids]).tolist() for table, ids in ((pairs.bytes_a, a), (pairs.bytes_b, b))]
        i = j = 0
        groups, linked = [], []
        for end in sorted(set(ends[0]) & set(ends[1])):
            k, n = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:n])))
            linked.append((a[k - 1], b[n - 1]))
            i, j = k, n
        links.append(linked)
        shown.append((row[0], len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    counts = Counter(link for linked in links for link in linked)
    best = defaultdict(int)
    for (_, piece), n in counts.items():
        best[piece] = max(best[piece], n)
    want = Counter(
        (*s[:4], len(k), sum(counts[x] == best[x[1]] for x in k), sum(counts[x] for x in k), s[4]) for s, k in zip(shown, links, strict=True)
    )
    assert Counter(tuple(r) for r in token_alignment(docs).collect()) == want
