"""Features of the quality classifier against a plain count for each text."""

import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from quarry.llm.quality_classifier import SHAPES, TABLE_BITS, Features, distinct_words, shapes_of
from quarry.llm.texts import WordHashes, mixed

#: Made up for the test: white space of all kinds, bytes that are no text, repeats, and texts without words.
TEXTS = [b"", b" \t\n", b"one", b" One  one\x0btwo\r\n", b"go go go!!! 1999", " café Straße 你好".encode(),
         b"a\x00\x00b \x00\x00 \x1c\x1c \xff\xfe\xff", b"one", b"aaB22--_x aab2-_x", b"\x0c"]


def plain_features(text: bytes) -> dict[int, float]:
    def slot(value: int) -> int:
        return int(mixed(np.array([value % 2**64], np.uint64))[0]) >> (64 - TABLE_BITS)

    words = text.split()
    hashes = [xxh3_64_intdigest(w) for w in words]
    shapes = [xxh3_64_intdigest(bytes(kind for kind, _ in groupby(w.translate(SHAPES)))) for w in words]
    found = Counter(slot(h + 1) for h in hashes) + Counter(slot(h + 2) for h in shapes)
    found += Counter(slot(3) for a, b in zip(words, words[1:]) if a == b)
    for kind, values in ((4, hashes), (5, shapes)):
        for a, b in zip(values, values[1:]):
            found[slot(int(mixed(np.array([(a + kind) % 2**64], np.uint64))[0]) + b)] += 1
    return {s: (n / len(words)) ** 0.5 for s, n in found.items()}


def test_features_are_those_of_each_text_alone():
    features = Features()
    for texts in (TEXTS, TEXTS[:2], [], TEXTS[::-1]):
        found = [{} for _ in texts]
        for number, slot, value in zip(*features.of(texts)):
            found[number][int(slot)] = value
        assert found == [pytest.approx(plain_features(t)) for t in texts]


def test_only_distinct_words_are_looked_up(monkeypatch):
    asked, of = [], WordHashes.of
    monkeypatch.setattr(WordHashes, "of", lambda self, texts: asked.extend(map(len, texts)) or of(self, texts))
    Features().of([b"the cat and the dog and the bird"] * 50)
    assert asked == [5, 5]


def test_words_and_shapes():
    distinct, text, place = distinct_words(TEXTS)
    assert len(set(distinct)) == len(distinct)
    for i, t in enumerate(TEXTS):
        assert [distinct[k] for k in place[text == i]] == t.split()
    assert shapes_of(distinct) == [re.sub(rb"(?s)(.)\1+", rb"\1", w.translate(SHAPES)) for w in distinct]
    assert shapes_of([]) == []
