"""Documents after near copies and repeated passages are taken out: whole rows, odd columns and word limits."""

import random

import numpy as np
from tokenizers import Tokenizer

from quarry.llm.bpe import ByteBpe, ChunkEncoder, read_vocabulary
from quarry.llm.repeated_passages import cut_repeats, joined_parts
from quarry.llm.shingle_join import keep_one_of_near_copies

SCHEMA = "doc_id bigint, text string, _kept string, n_chars int, _row string"


def prose(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(n))


def test_one_row_of_equal_rows_stays(spark):
    draw = random.Random(1)
    text, other = prose(draw, 80), prose(draw, 80)
    rows = [(1, text, "x", 1, "y"), (1, text, "x", 1, "y"), (2, text + " more", "x", 1, "y"), (3, other, None, 1, None),
            (3, other, None, 1, None), (4, None, None, None, None), (5, "", None, 0, None), (5, prose(draw, 30), None, 0, None)]
    kept = keep_one_of_near_copies(spark.createDataFrame(rows, SCHEMA), words=5, similarity=80)
    assert kept.columns == SCHEMA.replace(",", "").split()[::2]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 5]


def test_cut_passages_leave_words_apart(spark):
    draw = random.Random(2)
    passage, parts = prose(draw, 70), [prose(draw, 20) for _ in range(4)]
    rows = [(i, f"{a} {passage} {b}", "keep", 7, "row") for i, (a, b) in enumerate([parts[:2], parts[2:]])]
    got = {r.doc_id: r for r in cut_repeats(spark.createDataFrame(rows, SCHEMA), min_words=51).collect()}
    for i, (a, b) in enumerate([parts[:2], parts[2:]]):
        assert got[i].text.split() == f"{a} {b}".split()
        assert (got[i]._kept, got[i].n_chars, got[i]._row) == ("keep", len(got[i].text), "row")
    assert joined_parts([b"", b"a", b"b ", b"c", b"", b"\nd"]) == b"a b c\nd"


def test_a_passage_goes_only_if_one_other_place_has_all_of_it(spark):
    draw = random.Random(3)
    first, second, long = prose(draw, 45), prose(draw, 45), prose(draw, 51)
    texts = [f"{first} {second}", f"{prose(draw, 20)} {first} {prose(draw, 20)}", f"{second} {prose(draw, 20)}",
             f"{prose(draw, 9)} {long} {prose(draw, 9)}", f"{long} {prose(draw, 9)}"]
    got = {r.doc_id: r.text for r in cut_repeats(
        spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA), min_words=51).collect()}
    assert [got[i] == t for i, t in enumerate(texts)] == [True, True, True, False, False]
    assert [len(got[i].split()) for i in (3, 4)] == [18, 9]


def test_very_long_white_space_is_encoded():
    vocabulary = read_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    encoder = ChunkEncoder(ByteBpe(vocabulary))
    for text in (" " * 1_000_000, "start" + " \n" * 600_000 + "end of it"):
        assert np.array_equal(encoder.encode(text.encode()), tokenizer.encode(text, add_special_tokens=False).ids)
