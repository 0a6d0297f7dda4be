"""Licence notices in texts, from a positional index over the words of known notices.

The index holds, for each word of the templates, the templates and positions
where it stands. Rare words find a notice best, so each template is looked up by
its words with the highest inverse document frequency in the corpus at hand. A
rare word of the text and its position in a template together give the place
where that template would begin. At each such place the words that agree by
relative position are counted, and the template's key phrase must stand there
word for word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import groups_of_texts, ids_and_texts, map_texts
from quarry.session import read_table

#: ASCII letters in lower case, digits and bytes of other scripts make up words; all else parts them.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


@dataclass(frozen=True)
class Template:
    """A notice: its label, its words, and the phrase in it that must be there; by default all of it."""

    label: str
    text: str
    key: str = ""


#: Phrases that name a licence.
PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)
#: Sentences by which works are commonly put under a licence. Versions stand in the key phrase where the label has one.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files", "permission is hereby granted free of charge"),
    Template("mit", "mit license copyright"),
    Template("mit", "the mit license mit copyright"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                    "hereby granted", "permission to use copy modify and or distribute this software for any purpose"),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
                         "compliance with the license", "apache license version 2"),
    *(Template(label, f"licensed under the {name} version {label[-1]}", f"{name} version {label[-1]}") for label, name in (
        ("gpl-2", "gnu general public license"), ("gpl-3", "gnu general public license"),
        ("agpl-3", "gnu affero general public license"))),
    # The usual header of source files names the version after the publisher.
    *(Template(label, f"under the terms of the {header} {label[-1]} of the license", f"{header} {label[-1]}")
      for label, name in (("gpl-2", "gnu general public license"), ("gpl-3", "gnu general public license"),
                          ("agpl-3", "gnu affero general public license"))
      for header in (f"{name} as published by the free software foundation either version",
                     f"{name} as published by the free software foundation version")),
    Template("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    *(Template(label, f"subject to the terms of the {key}", key) for label, key in (
        ("mpl-2", "mozilla public license v 2 0"), ("mpl-2", "mozilla public license version 2 0"),
        ("mpl-1.1", "mozilla public license version 1 1"))),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc0", "released under the cc0 1 0 universal public domain dedication", "cc0 1 0 universal"),
    # Identifiers of the SPDX list, as source files give them in a line of their own.
    *(Template(label, f"spdx license identifier {identifier}") for label, identifier in (
        ("mit", "mit"), ("isc", "isc"), ("apache-2", "apache 2 0"), ("gpl-2", "gpl 2 0"), ("gpl-3", "gpl 3 0"),
        ("agpl-3", "agpl 3 0"), ("lgpl", "lgpl"), ("bsd", "bsd"), ("mpl-2", "mpl 2 0"), ("mpl-1.1", "mpl 1 1"),
        ("cc-by-sa", "cc by sa"), ("cc0", "cc0 1 0"))),
)
#: A template is looked up by so many of its rarest words.
RARE_WORDS = 2
#: Least part of a template's words that must agree by relative position.
MIN_AGREEMENT = 0.5


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class TemplateIndex:
    """Postings of the rarest words of the templates. ``texts_with`` gives the number of texts that hold a word."""

    def __init__(self, templates: Iterable[Template], texts_with: Mapping[bytes, int]):
        self.templates = [(t, words_of(t.text.encode()), words_of((t.key or t.text).encode())) for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.keys = []
        for number, (_, words, key) in enumerate(self.templates):
            begin = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
            self.keys.append((begin, key))
            # Rare words of the key phrase: wherever the phrase stands, they are there too.
            for word in sorted(set(key), key=lambda w: (texts_with.get(w, 0), w))[:RARE_WORDS]:
                self.postings[word] += [(number, i) for i in range(begin, begin + len(key)) if words[i] == word]

    def find(self, words: Sequence[bytes]) -> dict[tuple[int, int], float]:
        """(template, place of its key phrase) and the part of the template that agrees around it."""
        begins = {(number, at - i) for at, word in enumerate(words) if word in self.postings
                  for number, i in self.postings[word]}
        found = {}
        for number, begin in begins:
            first, key = self.keys[number]
            at = begin + first
            if at >= 0 and words[at:at + len(key)] == key:
                template = self.templates[number][1]
                agree = sum(0 <= begin + i < len(words) and words[begin + i] == w for i, w in enumerate(template))
                found[number, at] = agree / len(template)
        return found


def document_frequencies(docs: DataFrame, templates: Iterable[Template]) -> dict[bytes, int]:
    """How many of all texts hold each word of the templates: one row a word, counted over the whole corpus."""
    wanted = {w for t in templates for w in words_of(t.text.encode())}

    def run(batches):
        counts = Counter()
        for _, texts in groups_of_texts(batches):
            for text in texts:
                counts.update(wanted.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                         names=["word", "n"])

    rows = docs.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(row.word): row.n for row in rows}


def scan_licenses(docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named in each whole text.

    Columns: n_words; n_base (places where one of ``phrases`` stands);
    first_word and last_word (smallest and largest of these places, in words
    from 0, else null); base_labels; labels (also those of ``notices``), both
    distinct, sorted and joined by commas; score (how much of the best template
    agrees, 0 without any). Null and empty texts have zeros and empty labels.
    """
    texts = ids_and_texts(docs, id_col, text_col)
    templates, n_phrases = [*phrases, *notices], len(phrases)
    frequencies = document_frequencies(texts, templates)

    def compute():
        index = TemplateIndex(templates, frequencies)

        def scan(group):
            rows = []
            for text in group:
                words = words_of(text)
                found = {k: v for k, v in index.find(words).items() if k[0] < n_phrases or v >= MIN_AGREEMENT}
                base = [at for number, at in found if number < n_phrases]
                labels = [{templates[n].label for n, _ in found if n < most} for most in (n_phrases, len(templates))]
                rows.append((len(words), len(base), min(base, default=None), max(base, default=None),
                             *(",".join(sorted(x)) for x in labels), max(found.values(), default=0.0)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            return [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]

        return scan

    return map_texts(texts, compute, "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                                     "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
