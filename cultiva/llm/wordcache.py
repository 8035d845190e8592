"""Tokenize whole texts word by word, each distinct word once in a worker.

The library's encoder takes around a microsecond a byte, most of it spent on words it has seen
before.  Here every task keeps what the library returned for a word, and a
word with punctuation behind it is put together from both parts.  Texts are
cut only where the tokenizer itself always cuts, so the result is
that of encoding the whole text at once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable
from pathlib import Path

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Marks that may follow a word; none of them starts or ends a special token.
MARKS = ".,!?;:$&%#*"
#: A worker forgets its words when it holds so many.
CACHE_WORDS = 250_000

_tokenizers: dict[str, object] = {}


def tokenizer(path: str):
    """The tokenizer of a .json file, loaded once in a process, without truncation or padding."""
    if path not in _tokenizers:
        from tokenizers import Tokenizer

        made = Tokenizer.from_file(path)
        made.no_truncation()
        made.no_padding()
        _tokenizers[path] = made
    return _tokenizers[path]


def special_strings(path: str) -> list[str]:
    return [t.content for t in tokenizer(path).get_added_tokens_decoder().values()]


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = dict.fromkeys(printed) | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(printed)))}
    return {b: chr(c or b) for b, c in shown.items()}


_LETTER = _byte_letters()
#: Letters up to U+012F as byte-level tokenizers write their UTF-8 bytes.
_LETTERS = {c: "".join(_LETTER[b] for b in chr(c).encode()) for c in range(32, 304)}
_LAST = chr(303)


class WholeWords:
    """Token ids of many words at once, for a byte-level BPE whose tokens mark the end of a word by a ``suffix``.

    The mark is written as a zero byte, which no word holds, so the words of one long string come apart again.
    """

    def __init__(self, vocabulary: dict[str, int], suffix: str):
        import tiktoken

        byte = {letter: b for b, letter in _LETTER.items()}
        ends = {t for t in vocabulary if t.endswith(suffix)}
        self.last = {vocabulary[t] for t in ends}
        ranks = {bytes(byte[c] for c in t.removesuffix(suffix)) + b"\0" * (t in ends): i for t, i in vocabulary.items()}
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    @classmethod
    def of(cls, path: str) -> WholeWords | None:
        """For the tokenizer of a .json file; None if its tokens mark no ends, or its merges don't follow the order of the ids."""
        model = json.loads(Path(path).read_text())["model"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        made = [model["vocab"][a + b] for a, b in merges]
        first = len(model["vocab"]) - len(made)
        if not model.get("end_of_word_suffix") or made != list(range(first, first + len(made))):
            return None
        return cls(model["vocab"], model["end_of_word_suffix"])

    def ids(self, words: list[str]) -> list[list[int]]:
        made, first, last = [], 0, self.last
        ids = self.encoding.encode_ordinary("\0".join([*words, ""]))
        for at, i in enumerate(ids, 1):
            if i in last:
                made.append(ids[first:at])
                first = at
        return made


class WordCache:
    """What ``value`` makes of the token ids of a word; ``join`` puts the values of two parts together.

    ``path`` names a byte-level BPE tokenizer.  Words of Latin letters alone go
    straight to its BPE model, since nothing in them can be split or normalized; others take the whole encoder.
    """

    def __init__(self, path: str, value: Callable, join: Callable, fold_case: bool = False):
        self.encoder, self.value, self.join, self.fold_case = tokenizer(path), value, join, fold_case
        self.model = self.encoder.model
        self.known: dict = {}
        probes = [" Ab", "straße", "été"] if not fold_case else ["ab", "straße", "été"]
        self.whole = WholeWords.of(path)
        self.direct = self._ids(probes) == [self.encoder.encode(w, add_special_tokens=False).ids for w in probes]

    def _ids(self, words: list[str]) -> list[list[int]]:
        if self.whole:
            return self.whole.ids(words)
        return [[t.id for t in self.model.tokenize(w.translate(_LETTERS))] for w in words]

    def learn(self, words: Iterable[str]) -> None:
        """Encode the ``words`` that are not known yet."""
        if len(self.known) > CACHE_WORDS:
            self.known = {w: self.known[w] for w in words if w in self.known}
        known, space = self.known, "" if self.fold_case else " "
        split, letters, others = [], set(), set()
        for w in set(words).difference(known):
            head = w.rstrip(MARKS)
            tail = w[len(head) :]
            # A letter whose lower case is several characters ends in one that joins with the marks.
            if tail and not (head[-1:].isalpha() and len(head[-1].lower()) == 1):
                head, tail = w, ""
            if self.fold_case and head.isascii() and "<" not in head:
                head = head.lower()
            if tail or head != w:
                split.append((w, head, tail))
            for part in (head, tail) if tail else (head,):
                if part not in known:
                    if self.direct and part.removeprefix(space).isalpha() and (part.isascii() or max(part) <= _LAST):
                        letters.add(part)
                    else:
                        others.add(part)
        letters, others = list(letters), list(others)
        for w, ids in zip(letters, self._ids([w.lower() for w in letters] if self.fold_case else letters), strict=True):
            known[w] = self.value(ids)
        for w, made in zip(others, self.encoder.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[w] = self.value(made.ids)
        for w, head, tail in split:
            known[w] = self.join(known[head], known[tail]) if tail else known[head]


_caches: dict[tuple, WordCache] = {}


def forget() -> None:
    """Free the words kept in this process."""
    _caches.clear()


def shared_cache(kind: str, path: str, make: Callable[[], WordCache]) -> WordCache:
    """One cache for each kind and tokenizer in a worker process, kept from task to task."""
    if (kind, path) not in _caches:
        _caches[kind, path] = make()
    return _caches[kind, path]
