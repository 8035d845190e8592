"""Corpus operators against plain Python on small made-up rows, empty tables included."""

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cultiva.llm.fingerprints import fingerprint_report
from cultiva.llm.licences import licence_labels
from cultiva.llm.line_dedup import LineRuns, drop_repeated_lines, line_report
from cultiva.llm.mixing import mix_decisions, mixed
from cultiva.llm.packing import cut, encoded, pack
from cultiva.llm.scratch import text_slices
from cultiva.llm.shingle_join import near_duplicates, signatures, without_near_duplicates
from cultiva.llm.span_dedup import _has_earlier, drop_repeated_spans
from cultiva.llm.token_counts import frequent_words, token_counts
from cultiva.llm.wordcache import WholeWords, tokenizer
from cultiva.session import scratch_path
from tests.llm.odd_texts import PASSAGE, SCHEMA, rows, sentences

LOWER = {c: c + 32 for c in range(65, 91)}
WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.mark.parametrize(
    "operator",
    [near_duplicates, without_near_duplicates, mix_decisions, mixed, pack, licence_labels, line_report, drop_repeated_lines, token_counts, fingerprint_report, drop_repeated_spans],
)
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).isEmpty()


def _shingles(text):
    words = re.findall(WORD, (text or "").translate(LOWER))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs):
    data = rows()
    sets = [_shingles(r[1]) for r in data]
    group = list(range(len(data)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for r, g in zip(data, group, strict=True):
        least[g].append(r[0])
    want = Counter((r[0], len(s), min((i for i in least[g] if i is not None), default=None)) for r, s, g in zip(data, sets, group, strict=True))
    assert Counter(tuple(r) for r in near_duplicates(docs).collect()) == want
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {0, 3, 9} <= {r["doc_id"] for r in kept.collect()} and not {1, 2, 10} & {r["doc_id"] for r in kept.collect()}


def test_lines_match_plain_rule(docs):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for r in rows():
        for line in (r[1] or "").split("\n"):
            holders[key(line)].add(-1 if r[0] is None else r[0])
    want = Counter()
    for r in rows():
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == r[0]]
        want[(r[0], len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())] += 1
    assert Counter(tuple(r) for r in line_report(docs).collect()) == want
    assert drop_repeated_lines(docs).columns == docs.columns


def test_lines_of_later_documents_join_the_stored_runs(spark):
    # Line k stands in the documents from k to 29, so lines 0 to 25 are in five or more.
    lines = spark.range(30).selectExpr("id as doc", "explode(sequence(0, id)) as k1").selectExpr("doc", "k1", "-k1 as k2")
    folder = scratch_path(spark, "runs")
    for i in range(6):
        runs = LineRuns(spark, folder, fanout=2)  # goes on from what the last one left
        assert runs.batches == i
        runs.add(lines.where(f"doc % 6 = {i}"))
    assert LineRuns(spark, folder, fanout=2).runs == [(0, 3), (4, 5)]
    assert sorted(tuple(r) for r in runs.repeated(5).collect()) == [(k, -k, 29) for k in range(26)]
    assert runs.repeated(31).isEmpty() and LineRuns(spark, scratch_path(spark, "no-runs")).repeated(1).isEmpty()


def test_lines_of_earlier_documents_count(spark, docs):
    folder, docs = scratch_path(spark, "runs"), docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    line_report(docs.where("doc_id < 19"), batches=2, folder=folder)
    want = {tuple(r) for r in line_report(docs).where("doc_id >= 19").collect()}
    assert {tuple(r) for r in line_report(docs.where("doc_id >= 19"), batches=1, folder=folder).collect()} == want
    assert sum(r[2] for r in want) == 4  # two lines of each document but the last


def test_mix_comes_near_its_targets(spark):
    made = spark.range(4000).selectExpr("id as doc_id", "repeat('w ', cast(1 + id % 97 as int)) as text", "case when id % 3 = 0 then 'hot' when id % 50 = 1 then null else concat('s', id % 7) end as source")
    out = mix_decisions(made).toPandas()
    assert len(out) == 4000 and (out["taken"] <= 3 * out["size"]).all() and (out["taken"] % out["size"] == 0).all()
    by_source = out.groupby(["source_size", "target"])["taken"].sum().reset_index()
    assert ((by_source["taken"] - by_source["target"]).abs() <= 0.01 * by_source["target"] + 3).all()
    assert (by_source["target"] <= 3 * by_source["source_size"] * (1 + 1e-9)).all()
    assert abs(by_source["target"].sum() / out["size"].sum() - 1) < 1e-9
    assert sorted(mix_decisions(made.repartition(7)).toPandas()["taken"]) == sorted(out["taken"])


def test_mix_keeps_odd_rows(docs):
    assert mix_decisions(docs).count() == len(rows())
    assert mixed(docs).columns == docs.columns


def test_packed_pieces_restore_every_document(docs):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack(docs, with_tokens=True).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["ids_crc32"] == zlib.crc32(struct.pack(f"<{p['length']}I", *p["tokens"]))
        parts[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    seen = Counter()
    for doc_id, text in {(r[0], r[1]) for r in rows()}:
        want = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        for p in parts[doc_id]:
            assert p["doc_tokens"] == len(want) and want[p["start"] : p["start"] + p["length"]] == p["tokens"]
            seen[doc_id] += p["length"]
        assert seen[doc_id] == len(want) * (2 if doc_id == 4 else 1)
    lengths = []
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        lengths.append(at)
    assert max(lengths) <= 2048
    assert sum(2048 - n for n in lengths if n & (n - 1)) <= 0.05 * sum(lengths)


def test_cut_keeps_all_tokens():
    assert all(sum(cut(n)) == n and max(cut(n)) <= 2048 for n in range(1, 5000))


def test_token_counts_are_the_librarys(docs):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for r in rows():
        n = len(encoder.encode(r[1] or "", add_special_tokens=False).ids)
        want[(r[0], len((r[1] or "").encode()), n, n > 512)] += 1
    assert Counter(tuple(r) for r in token_counts(docs).collect()) == want


def test_frequent_words_come_from_all_texts(spark):
    made = spark.range(6000).selectExpr("concat('word', id) as text")
    assert len(frequent_words(made, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))) == 6000


def test_licence_phrases_match_plain_search(docs):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    want = Counter()
    for r in rows():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r[1] or "").translate(LOWER))
        found = [(k, label) for p, label in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        places = [k for k, _ in found]
        want[(r[0], len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found})))] += 1
    out = licence_labels(docs).collect()
    assert Counter(tuple(r)[:6] for r in out) == want
    labels = {r["doc_id"]: r["labels"] for r in out}
    assert labels[13] == "mit-notice" and labels[0] == ""  # a changed notice is still found


def test_notices_need_their_words_in_order(spark):
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    words = notice.split()
    texts = {  # made up for the test
        "Transfers all rights to A and all rights to B": ("", 0.0),
        "All rights to A. All rights reserved": ("reserved", 1.0),
        notice: ("bsd-notice", 1.0),
        " ".join(words[:10] + ["however"] + words[10:]): ("bsd-notice", 19 / 20),
        " ".join(words[:8] + words[:8] + words[:8]): ("", 0.0),
        " ".join(words[11:] + words[:11]): ("", 0.0),
    }
    out = licence_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["labels"], round(r["score"], 9)) for r in out} == {i: (a, round(b, 9)) for i, (a, b) in enumerate(texts.values())}


def test_fingerprints_follow_order_and_edits(docs):
    texts = sorted(((-1 if r[0] is None else r[0]), r[1] or "") for r in rows() if r[0] != 4)
    out = {(-1 if r["doc_id"] is None else r["doc_id"]): r for r in fingerprint_report(docs.where("doc_id is null or doc_id <> 4")).collect()}
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1], strict=True):
        n = len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        assert (out[i]["n_chars"], out[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert out[0]["fingerprint"] == out[1]["fingerprint"] and out[0]["near_next"] == 1
    assert out[3]["near_edited"] > 0.4 > out[3]["near_next"]


def test_repeated_passage_stays_in_the_first_document(docs):
    out = {r["doc_id"]: r for r in drop_repeated_spans(docs).collect() if r["doc_id"] is not None}
    texts = {r[0]: r[1] for r in rows()}
    middle = PASSAGE[150:-150]
    assert middle in out[4]["text"] and out[4]["n_dropped"] == 0
    assert middle not in out[5]["text"] and out[5]["text"].startswith(texts[5][:400]) and out[5]["text"].endswith(texts[5][-400:])
    assert out[1]["text"] == "" and out[6]["text"] is None
    assert all(out[i]["text"] == texts[i] for i in (7, 8, 9, 11, 12, 14))


def test_passages_pasted_into_sentences_are_found(spark):
    def prose(seed, n):  # without marks, so that only the words themselves can say where a passage is cut
        return sentences(seed, n).replace(".", "").lower().split()

    parts = [(prose(1000 + i, 5), prose(2000 + i, 7)[:51], prose(3000 + i, 5), prose(4000 + i, 6), prose(5000 + i, 4)) for i in range(300)]
    texts = [" ".join(a + p + b) for a, p, b, _, _ in parts] + [" ".join(c + p + d) for _, p, _, c, d in parts]
    out = {r["doc_id"]: r["text"] for r in drop_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all(out[i] == texts[i] for i in range(300))
    for i, (_, p, _, c, d) in enumerate(parts):
        left = out[300 + i].split()
        assert left[: len(c)] == c and left[-len(d) :] == d and len(left) < len(c) + len(d) + 16, p


def test_token_ids_of_many_scripts_match_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, rng = Tokenizer.from_file(path), random.Random(8)
    letters = list("aZéßİIıŞĞñçŒœÅﬁ文字日本한국어اbвгДΣσς𝔘😀Àǅŉΐ") + ["̇", "́", "e\u0301", "İ", "Tİ", "the", "'s", "ing", "<|endoftext|>"]
    marks = list(".,!?;:$&%#*'-() \n\t\u00a0\u3000") + ["...", " ", " ", "  "]
    texts = ["KABUL ETTİ.", "İ! İ", "ETTİ..."]
    texts += ["".join(rng.choice(letters if rng.random() < 0.7 else marks) for _ in range(rng.randrange(20))) for _ in range(20_000)]
    want = whole.encode_batch_fast(texts, add_special_tokens=False)
    for text, ids, w in zip(texts, encoded(texts, path), want, strict=True):
        assert struct.unpack(f"<{len(ids) // 4}I", ids) == tuple(w.ids), text


def test_all_regions_link_every_pair_at_the_threshold():
    rng, pairs = np.random.default_rng(2), 0
    for size in [45, 90, 180, 450, 900, 1800, 4500] * 30:
        shared = size * 8 // 9 + 1  # of two sets of this size, so that both reach 0.8 just so
        values = rng.integers(0, 1 << 63, 2 * size - shared, np.uint64) * np.uint64(2)
        a, b = np.sort(values[:size]), np.sort(np.concatenate((values[:shared], values[size:])))
        of, marks = signatures(np.concatenate((a, b)), np.array([size, size]), 80, None)
        assert set(marks[of == 0].tolist()) & set(marks[of == 1].tolist()), size
        pairs += 1
    assert pairs == 210


def test_long_near_duplicates_match_all_pairs(spark):
    rng, texts = random.Random(6), []
    for family in range(4):
        base = sentences(200 + family, 180).split()  # over 1,400 words
        for changes in (0, 12, 26, 32, 40, 90):
            words = base.copy()
            for place in rng.sample(range(len(words)), changes):
                words[place] = f"new{rng.random()}"
            texts.append(" ".join(words))
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: group.index(g) for g in group}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates(rows, most_regions=None).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(i, least[g]) for i, g in enumerate(group)]


def test_passage_in_every_document_stays_in_the_first(spark):
    made = [(i, f"{sentences(1000 + i, 3)} {PASSAGE} {sentences(5000 + i, 3)}") for i in range(400)]
    out = drop_repeated_spans(spark.createDataFrame(made, "doc_id long, text string").repartition(5)).collect()
    core = " ".join(PASSAGE.split()[10:-10])
    assert len(out) == 400 and [r["doc_id"] for r in out if core in r["text"]] == [0]
    for r in out:
        assert sentences(1000 + r["doc_id"], 2) in r["text"] and sentences(5000 + r["doc_id"], 3)[40:] in r["text"]


def test_spans_with_a_smaller_document():
    spans, docs = np.array([5, 7, 5, 9, 5, 7]), np.array([3, 3, 1, 1, 1, 3])
    assert _has_earlier(spans, docs).tolist() == [True, False, False, False, False, False]
    assert _has_earlier(spans[:0], docs[:0]).tolist() == []


def test_words_encoded_together_come_apart_again():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(3)
    # Made-up words: letters of several lengths in UTF-8, in any order.
    words = ["".join(rng.choices("etaoinshrdluéüßñçğ", k=rng.randint(1, 14))) for _ in range(20_000)] + ["a", "x" * 5000]
    want = [e.ids for e in tokenizer(path).encode_batch(words, add_special_tokens=False)]
    assert WholeWords.of(path).ids(words) == want
    assert WholeWords.of(path).ids([]) == []
    assert WholeWords.of(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) is None


def test_text_blocks_hold_as_much_as_asked_for():
    # Made-up texts: a null, a long one that stays whole, and short ones.
    texts = [None, "a" * 250, *["b" * 40] * 5, ""]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    blocks = [b.column("text").to_pylist() for b in text_slices(iter([batch]), most=100)]
    assert sum(blocks, []) == texts
    assert all(len(b) == 1 or sum(len(t or "") for t in b) <= 100 for b in blocks[1:])
    assert [len(b) for b in blocks] == [2, 2, 2, 2]
