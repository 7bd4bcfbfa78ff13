"""A small made-up corpus with the odd cases that real ones have."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, id string, component string, `_slot` int"


def documents() -> list[tuple]:
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(2, 6))) for _ in range(300)]
    prose = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    line = "A line that Many documents share, word for word, in spite of their authors"
    base = [prose(120) for _ in range(6)]
    texts = [*base, base[0], base[0], None, "", " \n\t", "one two", "One  TWO", "x", "\n\n" + line, prose(5000)]
    for text in base[:4]:
        own = text.split(" ")
        own[60] = "changed"
        texts += [" ".join(own), line.upper() + "\n" + prose(40), prose(30) + "\n  " + line + " \n" + text[100:400], text.replace(" ", "\n", 20)]
    sources = ["b", "a", None, "a", "a", "c"]
    return [(k * 3 + 1, text, ["en", "fr", None][k % 3], sources[k % 6], "x", "y", 1) for k, text in enumerate(texts)]


def small(text: str | None) -> str:
    """ASCII capitals made small."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


class Links:
    """Components over links, by the smallest id."""

    def __init__(self, ids):
        self.parent = {i: i for i in ids}

    def root(self, i):
        while self.parent[i] != i:
            i = self.parent[i]
        return i

    def join(self, a, b):
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
