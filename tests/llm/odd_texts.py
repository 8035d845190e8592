"""Rows made up for the tests: ordinary sentences, copies, near copies and texts that break naive code."""

import random

_WORDS = "river stone light garden window paper morning engine silver market bridge forest candle harbor letter".split()


def sentences(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(" ".join(rng.choice(_WORDS) + str(rng.randrange(40)) for _ in range(8)).capitalize() + "." for _ in range(n))


PASSAGE = sentences(99, 9)
LINE = "This exact line is long enough to be compared and stands in many documents"


def rows() -> list[tuple]:
    """(doc_id, text, source, component, dim): the last two have names that operators use inside."""
    base = sentences(1, 30)
    words = base.split()
    texts = [
        base,
        base,
        " ".join(words[:100] + ["changed"] + words[101:]),
        " ".join(words[:120] + sentences(2, 30).split()),
        sentences(3, 20) + " " + PASSAGE + " " + sentences(4, 10),
        sentences(5, 12) + " and then " + PASSAGE + " " + sentences(6, 22),
        None,
        "",
        " \n\t ",
        "one two three",
        "one two three",
        "x" * 20_000,
        "Released under the MIT License. See the Apache  License, and the GNU General Public License\nMIT-License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and its documentation files, to deal in the Software without restriction",
        "it's 'sure  <|endoftext|>. Ünï   wörd   é é, A\x1cb “Hi” 12,5\r\n",
        "word " * 15_000,
    ]
    texts += [f"{LINE}\n{sentences(50 + i, 2)}\n  {LINE.upper()}\t" for i in range(6)]
    sources = ["b", "a", None, "c"]
    out = [(i, t, sources[i % 4], "x", 7) for i, t in enumerate(texts)]
    return [*out, out[4], (None, base, "a", None, None)]


SCHEMA = "doc_id long, text string, source string, component string, dim int"
