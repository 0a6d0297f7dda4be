"""Corpus operators against brute force over small, made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import bpe, exact_dedup, licenses, packing, repeated_passages, repetition, shingle_join
from quarry.llm import quality_classifier, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, kept boolean, _key string"


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéñ中", k=draw.randint(1, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(draw.choice(words) + draw.choice(["", "", ",", ".\n", "  "]) for _ in range(n))

    base, passage = prose(120), prose(90)
    near = [" ".join(base.split(" ")[:i] + ["new"] + base.split(" ")[i + 1:]) for i in range(0, 120, 7)]
    return [
        None, "", " \n\t ", "one", "one", "two words", "a b c", "a  b\nc", "A B C", "x" * 3000, "ab" * 900, "word " * 700,
        base, base, base + " ", *near, prose(60) + passage + prose(60), passage + prose(200), prose(50) + passage,
        prose(9000), "don't <|endoftext|> stop\x1c\x85 \xa0 now", "Released under the MIT License.", "Apache-License, version 2.0 (CC BY-NC)",
        *(prose(draw.randint(1, 80)) for _ in range(40)),
    ]


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {i * 3: text for i, text in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 5 else f"s{i % 3}", 1, "clash", None, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return bpe.read_vocabulary()


def by_id(frame) -> dict:
    rows = frame.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_copies(docs, texts):
    found = by_id(exact_dedup.mark_copies(docs))
    plain = {i: re.sub("[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    size = Counter(plain.values())
    for i, text in plain.items():
        first = min(j for j in plain if plain[j] == text)
        assert found[i][1:] == (first, size[text], i == first, hashlib.sha256(text.encode()).hexdigest())
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in found if found[i].kept}


def test_copies_with_a_full_filter_and_repeated_rows(docs):
    twice = docs.unionByName(docs)
    marked = exact_dedup.mark_copies(twice, max_filter_bits=1).collect()
    kept = {r.doc_id for r in exact_dedup.mark_copies(docs).where("kept").collect()}
    assert sorted(r.doc_id for r in marked if r.kept) == sorted(kept)
    assert exact_dedup.drop_copies(twice).count() == len(kept)


def test_near_copies(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert len(set(group.values())) < len(group) - 10
    found = by_id(shingle_join.near_copies(docs, block_shingles=300))  # several blocks in a cluster
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_copies_that_are_similar_to_their_original_only(spark):
    draw = random.Random(3)
    original = [f"w{i}" for i in range(212)]
    rows = [(0, " ".join(original))]
    for i in range(1, 101):  # made-up copies: 4 words changed give 0.86 to the original, and about 0.74 to each other
        copy = list(original)
        for part in range(4):
            copy[53 * part + draw.randint(4, 48)] = f"new{i}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    assert {r.component_id for r in shingle_join.near_copies(docs).collect()} == {0}


def test_index_finds_all_similar_sets():
    draw = np.random.default_rng(2)
    for size in (7, 12, 30, 80, 300, 2000):
        for similarity in (80, 85, 90):
            one = draw.integers(0, 2**63, size, dtype=np.uint64)
            changes = (100 - similarity) * size // (100 + similarity)  # so many replaced reach the limit at most
            for other in (np.append(one[changes:], draw.integers(0, 2**63, changes, dtype=np.uint64)),
                          one[:size - (100 - similarity) * size // 100]):
                if np.array_equal(one, other):  # equal sets are one class and need no key
                    continue
                values, starts = np.concatenate([one, other]), np.array([0, size, size + len(other)])
                number, keys = shingle_join.index_keys(values, starts, similarity)
                assert set(keys[number == 0].tolist()) & set(keys[number == 1].tolist())


@pytest.mark.parametrize("length", [40, 400])
def test_repeats(docs, texts, length):
    found = by_id(repeated_passages.remove_repeats(docs, length))
    raw = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(t[k:k + length] for t in raw.values() for k in range(len(t) - length + 1))
    for i, text in raw.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if count[text[k:k + length]] > 1:
                gone[k:k + length] = True
        assert found[i]._kept == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert len(found[i]._spans) == np.sum(np.diff(np.append(0, gone.astype(int))) == 1)


def test_corpus_keeps_no_repeated_passage_of_over_50_words(spark):
    def made_up(name: str, n: int) -> str:
        return " ".join(f"{name}{i}" for i in range(n))

    passage, tiny, short, long_words = made_up("p", 51), " ".join("abcdefghijklmnopq" * 3), made_up("short", 40), "x" * 410
    rows = [(i, f"{made_up(f'own{i}', 30)} {repeat} {made_up(f'end{i}', 30)}")
            for i, repeat in enumerate([passage, tiny, short, long_words] * 2)]
    assert len(passage) < 400
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    left = {i: r.text for i, r in by_id(corpus_pipeline.without_repeats(spark, docs, "")).items()}
    for i, repeat in enumerate([passage, tiny, short, long_words] * 2):
        assert (repeat in left[i]) == (repeat == short)
        assert left[i].startswith(f"own{i}0 ") and left[i].endswith(f" end{i}29")


def test_encoding_and_packing(docs, texts, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    decoded = by_id(bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary))
    for i, ids in expected.items():
        assert np.frombuffer(decoded[i].ids, "<u4").tolist() == ids
        assert decoded[i].text == tokenizer.decode(ids, skip_special_tokens=False)
    for targets in (None, {"s0": 5.0, "": 1.0}):
        pieces = packing.pack(docs, vocabulary, targets, sequence_tokens=64, window_sequences=4, max_queues=2).collect()
        position = 0
        for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
            assert piece.sequence_id * 64 + piece.offset == position and piece.offset + piece.length <= 64
            position += piece.length
        for i, ids in expected.items():
            own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
            assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*ids, 0]


def test_packing_shuffles_no_tokens_unless_the_places_are_many(spark, docs, vocabulary):
    limit, found = "spark.sql.autoBroadcastJoinThreshold", {}
    before = spark.conf.get(limit)
    repeated = docs.union(docs).repartition(3)
    try:
        for most in ("10m", "-1"):
            spark.conf.set(limit, most)
            pieces = packing.pack(repeated, vocabulary, sequence_tokens=64, window_sequences=4, max_queues=2)
            plan = pieces._jdf.queryExecution().executedPlan().toString()
            assert ("Exchange hashpartitioning(" in plan) == (most == "-1")
            found[most] = sorted(pieces.collect(), key=lambda p: (p.sequence_id, p.offset))
    finally:
        spark.conf.set(limit, before)
    assert found["10m"] == found["-1"]


def test_small_sources_keep_their_targets(spark, vocabulary):
    sources = ["large"] * 60 + ["middle"] * 40 + ["small"] * 20
    rows = [(i, "one two three four", source) for i, source in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    for most in (1, 2):
        pieces = packing.pack(docs, vocabulary, {"small": 3.0, "large": 1.0}, sequence_tokens=16, window_sequences=4,
                              max_queues=most)
        first = Counter()
        for piece in pieces.where("sequence_id < 4").collect():
            first[piece.source] += piece.length
        assert abs(first["small"] - 3 * first["large"]) <= 3


def test_small_chunks_give_the_same_ids(texts, vocabulary):
    encoder = bpe.ChunkEncoder(bpe.ByteBpe(vocabulary), limit=5, hash_bytes=4, chunk_bytes=8)
    for text in texts.values():
        text = text or ""
        assert encoder.encode(text.encode()).tolist() == encoder.bpe.tokenizer.encode(text, add_special_tokens=False).ids


def test_windows_keep_to_their_targets():
    totals, weights = np.array([9000, 3000, 500]), np.array([2.0, 1.0, 1.0])
    schedule = packing.Schedule(totals, weights, 100)
    served = np.diff([schedule.served(k) for k in range(schedule.count + 1)], axis=0)
    assert (served >= 0).all() and (served.sum(axis=0) == totals).all()
    assert (np.abs(served[:20] - [50, 25, 25]) <= 1).all()  # until the smallest queue is dry


def test_repetition(docs, texts):
    found = by_id(repetition.repetition_statistics(docs))
    for i, text in texts.items():
        w, repeats = words(text), {}
        for n in (3, 8):
            grams = [tuple(w[k:k + n]) for k in range(len(w) - n + 1)]
            count = Counter(grams)
            repeats[n] = len({k + j for k, g in enumerate(grams) if count[g] > 1 for j in range(n)})
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert found[i][1:7] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                 len(lines) - len(set(lines)), repeats[3], repeats[8])
        assert (found[i].longest_repeat > 0) == (repeats[8] > 0)
        unique = bisect_left(range(8, len(w) + 1), True, key=lambda n: (
            len({tuple(w[k:k + n]) for k in range(len(w) - n + 1)}) == len(w) - n + 1))
        assert found[i].longest_repeat == (unique and unique + 7)


def test_licenses(docs, texts):
    found = by_id(licenses.scan_licenses(docs))
    names = {text: found[i] for i, text in texts.items()}
    mit, several = names["Released under the MIT License."], names["Apache-License, version 2.0 (CC BY-NC)"]
    assert (mit.n_words, mit.n_base, mit.first_word, mit.base_labels, mit.score) == (5, 1, 1, "mit", 1.0)
    assert (several.first_word, several.last_word, several.labels) == (0, 5, "apache-2,cc-by-nc")
    assert names[""][1:] == (0, 0, None, None, "", "", 0.0)


def test_headers_of_source_files_name_their_licence(spark):
    header = """
 * This program is free software{0} you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation{1}version {2} of the License{3}
 """
    later = ", or\n * (at your option) any later version."
    rows = [(2, header.format(";", "; either ", 2, later)), (3, header.format(":", ", either ", 3, later)),
            (12, header.format(";", "; ", 2, ".")), (13, header.format(":", ", ", 3, "."))]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert {i: r.labels for i, r in found.items()} == {2: "gpl-2", 3: "gpl-3", 12: "gpl-2", 13: "gpl-3"}
    assert all(r.score == 1 and r.base_labels == "" for r in found.values())


def test_notices_are_told_apart_by_version(spark):
    expected = {
        "The contents of this file are subject to the Mozilla Public License Version 1.1": "mpl-1.1",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
        "Licensed under the GNU Affero General Public License, version 1": "",
        "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007": "agpl-3",
        "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991": "gpl-2",
        "The MIT License (MIT)\n\nCopyright (c) 2020": "mit",
        "MIT License\n\nCopyright (c) 2020": "mit",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": "isc",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2",
        "# SPDX-License-Identifier: Apache-2.0": "apache-2",
        "/* SPDX-License-Identifier: BSD-3-Clause */": "bsd",
        "They gave him a license and an identifier.": "",
    }
    texts = dict(enumerate(expected))
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")))
    assert {texts[i]: row.labels for i, row in found.items()} == expected


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality_classifier, "quality")])
def test_classifiers_on_held_out_texts(spark, module, label):
    draw = random.Random(1)
    usual = ["".join(draw.choices("aeioulmnrst", k=5)) for _ in range(200)]
    rows = []
    for i in range(600):  # made-up texts: every third one holds made-up marker words
        marked = i % 3 == 0
        rows.append((i, " ".join(draw.choices(usual, k=40) + ["zzgrub", "qqvex"] * 3 * marked), int(marked)))
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, {label} int")
    weights = module.train(docs.select("doc_id", "text"), docs.select("doc_id", label))
    scores = by_id(module.score_texts(docs, weights))
    wrong = [i for i, _, marked in rows if zlib.crc32(str(i).encode()) % 5 == 0 and (scores[i].score >= 0.5) != bool(marked)]
    assert not wrong
    odd = spark.createDataFrame([(1, None), (None, ""), (2, "zz" * 50_000)], "doc_id bigint, text string")
    assert all(0 <= r.score <= 1 for r in module.score_texts(odd, weights).collect())
    assert module.train(docs, docs.select("doc_id", F.lit(None).cast("int").alias(label))).size == 0
    assert module.score_texts(docs, np.zeros(0)).count() == 600


def test_empty_tables(docs, vocabulary):
    none = docs.where("false")
    for frame in (exact_dedup.mark_copies(none), exact_dedup.drop_copies(none), shingle_join.near_copies(none),
                  repeated_passages.remove_repeats(none), bpe.encode_texts(none, vocabulary), packing.pack(none, vocabulary),
                  repetition.repetition_statistics(none), licenses.scan_licenses(none)):
        assert frame.count() == 0
