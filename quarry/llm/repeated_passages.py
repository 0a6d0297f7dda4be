"""Passages that stand more than once anywhere in a corpus, found by prefix-free parsing.

A window is a string of ``length`` bytes. Windows that occur twice are found in
two steps, as in the construction of a suffix array by prefix-free parsing:

1. Each text is parsed into phrases. A rolling hash picks triggers, and the
   windows with the same trigger form a phrase, which reaches from the first byte
   of its first window to the last byte of its last. Triggers depend on the window
   alone, so equal windows have equal triggers at the same distance, and
   repetitive text gives few distinct phrases. The parse is a table of phrase
   fingerprints. All windows of a phrase that the parse holds twice are repeats.
2. The distinct phrases that share the bytes behind their trigger with another one
   form the dictionary. Its suffixes are put in order by their first ``length``
   bytes, and neighbours that agree are repeats too, though their phrases differ.

Everything else is unique after the first step, and its text is never shuffled
for comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.filters import look_up
from quarry.llm.tables import written
from quarry.llm.texts import groups_of_texts, mixed
from quarry.session import read_table

#: Length of a repeated string in bytes.
LENGTH = 400
#: Bytes that the rolling hash covers.
TRIGGER_BYTES = 16
#: Dictionary phrases with the same core are compared in slices, one for each so many.
SLICE_PHRASES = 20_000
FACTOR = 0x9E3779B97F4A7C15


class Fingerprints:
    """Hashes of any part of a text in constant time, the same wherever the part stands."""

    def __init__(self, text: np.ndarray):
        powers, self.inverse = (np.cumprod(np.append(np.uint64(1), np.full(len(text), factor, np.uint64)))
                                for factor in (FACTOR, pow(FACTOR, -1, 2**64)))
        self.sums = np.append(np.uint64(0), np.cumsum(mixed(text.astype(np.uint64) + np.uint64(1)) * powers[:-1]))

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.inverse[starts])


def phrases(prints: Fingerprints, starts: np.ndarray, length: int, spread: int,
            trigger: int = TRIGGER_BYTES) -> np.ndarray:
    """(text, first, last, trigger) of each phrase: the places of its first and last window and of its trigger.

    The trigger of a window is the place with the smallest hash among its first ``spread`` places.
    """
    size = int(starts[-1])
    places = size - length + 1
    if places <= 0:
        return np.zeros((4, 0), np.int64)
    at = np.arange(size - trigger + 1)
    order = (prints.of(at, at + trigger) & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64)
    # The smallest of each `spread` neighbours, from running minima in blocks of that size.
    blocks = np.full(-(-len(order) // spread) * spread + spread, np.uint64(2**64 - 1))
    blocks[:len(order)] = order
    rows = blocks.reshape(-1, spread)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    owner = (np.minimum(ahead[:places], behind[spread - 1:spread - 1 + places]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:places]
    inside = np.flatnonzero(np.arange(places) + length <= starts[text + 1])
    cut = np.flatnonzero((owner[inside][1:] != owner[inside][:-1]) | (np.diff(inside) != 1) | (text[inside][1:] != text[inside][:-1])) + 1
    first, last = inside[np.append(0, cut)[:len(inside)]], inside[np.append(cut, len(inside)) - 1][:len(inside)]
    return np.stack([text[first], first, last, owner[first]])


def parse(prints: Fingerprints, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(core, phrase, text, first, last, count) for the phrases of a group of texts.

    ``core`` is the fingerprint of the bytes behind the trigger that all windows
    of the phrase share. A phrase that the group holds several times is counted
    by its first row; its other rows have the count 0, which marks them as
    repeats, and a core of their own, which spreads them over all tasks.
    """
    spread = length // 2
    text, first, last, at = phrases(prints, starts, length, spread)
    core = prints.of(at, at + length - spread + 1)
    phrase = mixed(prints.of(first, last + length) + ((at - first) * length + last - first).astype(np.uint64))
    order = np.lexsort((phrase, core))
    new = np.append(True, (core[order][1:] != core[order][:-1]) | (phrase[order][1:] != phrase[order][:-1]))[:len(order)]
    count = np.zeros(len(order), np.int64)
    count[order[new]] = np.diff(np.append(np.flatnonzero(new), len(order)))
    core = np.where(count > 0, core, mixed(core + first.astype(np.uint64)))
    return core.view(np.int64), phrase.view(np.int64), text, first - starts[text], last - starts[text], count


def starts_of(texts: list[bytes]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)


def phrase_table(texts: DataFrame, length: int) -> DataFrame:
    """The repeated phrases and the dictionary, written to the shared folder.

    Columns: key, first, last, repeated, listed, core, slices. Rows that are
    neither ``repeated`` nor ``listed`` in the dictionary are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group in groups_of_texts(batches):
            starts = starts_of(group)
            core, phrase, text, *rest = parse(Fingerprints(np.frombuffer(b"".join(group), np.uint8)), starts, length)
            columns = [pa.array(core), pa.array(phrase), batch.column(0).take(pa.array(text)), *map(pa.array, rest)]
            yield pa.RecordBatch.from_arrays(columns, names=["core", "phrase", "key", "first", "last", "n"])

    rows = texts.select("key", "text").mapInArrow(
        run, "core bigint, phrase bigint, key bigint, first bigint, last bigint, n bigint")
    core, phrase = Window.partitionBy("core"), Window.partitionBy("core", "phrase")
    one_of_each = F.row_number().over(phrase.orderBy("key", "first")) == 1
    rows = (
        rows.withColumn("rivals", F.min("phrase").over(core) < F.max("phrase").over(core))
        .withColumn("same", F.sum("n").over(phrase)).withColumn("one", one_of_each)
        .withColumn("some_unique", F.min("same").over(core) == 1)
        .withColumn("slices", F.ceil(F.sum(F.col("one").cast("int")).over(core) / SLICE_PHRASES).cast("int"))
        .withColumn("repeated", F.col("same") != 1)
        .withColumn("listed", F.col("rivals") & F.col("some_unique") & F.col("one"))
        .where("repeated or listed").drop("phrase", "n", "rivals", "same", "one", "some_unique")
    )
    return written(rows, "phrases")


def dictionary_repeats(texts: DataFrame, table: DataFrame, length: int) -> DataFrame:
    """(key, first, last): windows of dictionary phrases that stand in another phrase too."""
    wanted = table.where("listed").groupBy("key").agg(
        F.collect_list(F.struct("first", "last", "core", "repeated", "slices")).alias("phrases"))
    rows = texts.join(wanted.hint("shuffle_hash"), "key").select("key", "text", "phrases")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group in groups_of_texts(batches):
            lists = batch.column(2)
            row, fields = lists.value_parent_indices().to_pylist(), lists.flatten()
            first, last, core, repeated, slices = (fields.field(i) for i in range(5))
            parts = [group[r][a:b + length] for r, a, b in zip(row, first.to_pylist(), last.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [core, pa.array(parts, pa.binary()), batch.column(0).take(pa.array(row, pa.int64())), first, repeated, slices],
                names=["core", "text", "key", "first", "repeated", "slices"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Takes rows in the order of their core and slice; the last core of a batch waits for the next batch."""
        held = [np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, bool, np.int64)]
        for batch, group in groups_of_texts(batches):
            starts = starts_of(group)
            prints = Fingerprints(np.frombuffer(b"".join(group), np.uint8))
            counts = np.diff(starts) - length + 1
            row = np.repeat(np.arange(len(group)), counts)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            at = starts[row] + offset
            window = prints.of(at, at + length)
            column = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in
                      ("core", "key", "first", "repeated", "slices", "slice")}
            mine = window % column["slices"][row].astype(np.uint64) == column["slice"][row].astype(np.uint64)
            row, offset, window = row[mine], offset[mine], window[mine]
            new = [window, column["key"][row], column["first"][row] + offset, column["repeated"][row], column["core"][row]]
            held = [np.concatenate(x) for x in zip(held, new)]
            open_core = held[4] == column["core"][-1]
            yield agreeing(*(x[~open_core] for x in held))
            held = [x[open_core] for x in held]
        yield agreeing(*held)

    return (
        rows.mapInArrow(cut, "core bigint, text binary, key bigint, first bigint, repeated boolean, slices int")
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .repartition("core", "slice").sortWithinPartitions("core", "slice")
        .mapInArrow(compare, "key bigint, first bigint, last bigint")
    )


def agreeing(window: np.ndarray, key: np.ndarray, place: np.ndarray, repeated: np.ndarray, core: np.ndarray) -> pa.RecordBatch:
    """The places, as runs, of windows that agree with a neighbour in order and are not known as repeats yet."""
    order = np.lexsort((window, core))
    same = (window[order][1:] == window[order][:-1]) & (core[order][1:] == core[order][:-1])
    found = order[np.append(same, False)[:len(order)] | np.append(False, same)[:len(order)]]
    found = found[~repeated[found]]
    found = found[np.lexsort((place[found], key[found]))]
    key, place = key[found], place[found]
    cut = np.flatnonzero((np.diff(place) != 1) | (key[1:] != key[:-1]))
    first, last = np.append(0, cut + 1)[:len(key)], np.append(cut, len(key) - 1)[:len(key)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (key[first], place[first], place[last])],
                                      names=["key", "first", "last"])


def union_of_spans(firsts: list[int], stops: list[int]) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the spans cover."""
    spans: list[tuple[int, int]] = []
    for first, stop in sorted(zip(firsts, stops)):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(stop, spans[-1][1]))
        else:
            spans.append((first, stop))
    return spans


def joined_parts(parts: list[bytes]) -> bytes:
    """The parts in a row, with a space between two that would otherwise join their words."""
    out: list[bytes] = []
    for part in filter(None, parts):
        if out and not out[-1][-1:].isspace() and not part[:1].isspace():
            out.append(b" ")
        out.append(part)
    return b"".join(out)


def repeats_of_words(texts: DataFrame, spans: DataFrame, length: int, min_words: int) -> DataFrame:
    """(key, first, stop): strings of ``min_words`` words, or of ``length`` bytes from the start of a word, that stand
    elsewhere as a whole.

    ``spans`` has the shorter strings that repeat. Neighbours among them may
    repeat in different places, so all longer strings that they make up are
    counted by their fingerprints.
    """
    lists = spans.groupBy("key").agg(F.collect_list("first").alias("first"), F.collect_list("stop").alias("stop"))
    wanted = look_up(texts, "key", spans.select("key"), "_wanted").where("_wanted").drop("_wanted")
    rows = wanted.join(lists.hint("shuffle_hash"), "key").select("key", "text", "first", "stop")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group in groups_of_texts(batches):
            for key, whole, firsts, stops in zip(batch.column(0).to_pylist(), group, *(batch.column(i).to_pylist() for i in (2, 3))):
                codes = np.frombuffer(whole, np.uint8)
                part = np.concatenate([[True], (codes == 32) | ((codes >= 9) & (codes <= 13)), [True]])
                begins, ends = np.flatnonzero(part[:-1] & ~part[1:]), np.flatnonzero(~part[:-1] & part[1:])
                found = [np.zeros((2, 0), np.int64)]
                for a, b in union_of_spans(firsts, stops):
                    word, stop = np.searchsorted(begins, a), np.searchsorted(ends, b, side="right")
                    if stop - word >= min_words:
                        found.append(np.stack([begins[word:stop - min_words + 1], ends[word + min_words - 1:stop]]))
                    at = begins[word:np.searchsorted(begins, b - length, side="right")]
                    # Where words are long, so many bytes may hold fewer words.
                    at = at[np.searchsorted(ends, at + length, side="right") - np.searchsorted(begins, at) < min_words]
                    found.append(np.stack([at, at + length]))
                first, stop = np.unique(np.concatenate(found, axis=1), axis=1)
                if len(first):
                    prints = Fingerprints(codes).of(first, stop).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(prints), pa.array(np.full(len(first), key)), pa.array(first), pa.array(stop)],
                                                     names=["print", "key", "first", "stop"])

    strings = written(rows.mapInArrow(run, "print bigint, key bigint, first bigint, stop bigint"), "longer-strings")
    # Written first: both sides of the join are then read anew, and Spark can split the rows of a very common string.
    several = written(strings.groupBy("print").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("print"), "common-strings")
    return strings.join(several, "print").select("key", "first", "stop")


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int | None = None, part_words: bool = False) -> DataFrame:
    """``docs`` with the columns ``_kept`` (binary) and ``_spans`` (array of first and stop byte) at the end.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    elsewhere in any text, its own included. All copies go, overlaps count, and
    strings never cross texts. ``_kept`` holds the remaining UTF-8 bytes. Null
    texts count as empty. A row that is repeated as a whole is a copy of itself.

    With ``min_words``, strings of so many whole words go, however short the
    words are, and strings of ``length`` bytes only from the start of a word. With ``part_words`` a space takes the place of a string
    between two words.
    """
    # So many words have at least one byte each and one between them.
    shortest = length if min_words is None else min(length, 2 * min_words - 1)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.struct("*").alias("row"), text.alias("text"),
                        F.xxhash64(F.col(id_col).cast("string"), text).alias("key"))
    table = phrase_table(keyed, shortest)
    spans = table.where("repeated").select("key", "first", "last").unionByName(
        dictionary_repeats(keyed.select("key", "text"), table, shortest)).select(
        "key", "first", (F.col("last") + shortest).alias("stop"))
    if min_words is not None:
        spans = repeats_of_words(keyed.select("key", "text"), written(spans, "short-strings"), length, min_words)
    spans = spans.groupBy("key").agg(F.collect_list("first").alias("first"), F.collect_list("stop").alias("stop"))
    joined = keyed.join(spans.hint("shuffle_hash"), "key", "left").select("row", "text", "first", "stop")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group in groups_of_texts(batches):
            kept, found = [], []
            for whole, first, stop in zip(group, batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                found.append(union_of_spans(first or [], stop or []))
                edges = [0, *(x for span in found[-1] for x in span), len(whole)]
                rest = [whole[a:b] for a, b in zip(edges[::2], edges[1::2])]
                kept.append(joined_parts(rest) if part_words else b"".join(rest))
            spans = pa.array([[{"first": a, "stop": b} for a, b in x] for x in found],
                             pa.list_(pa.struct([("first", pa.int64()), ("stop", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), spans], names=["row", "_kept", "_spans"])

    schema = f"row {keyed.schema['row'].dataType.simpleString()}, _kept binary, _spans array<struct<first:bigint,stop:bigint>>"
    return joined.mapInArrow(run, schema).select("row.*", "_kept", "_spans")


def cut_repeats(docs: DataFrame, length: int = LENGTH, min_words: int | None = None) -> DataFrame:
    """``docs`` with ``text``, and ``n_chars`` where there is one, as :func:`remove_repeats` leaves them.

    A character that a cut goes through is removed as a whole. Where a cut would
    join two words, a space parts them.
    """
    # Columns of the documents stay in a struct, whatever their names.
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "text")
    cut = remove_repeats(rows, length, min_words=min_words, part_words=True)
    rest = F.replace(F.make_valid_utf8(F.col("_kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    touched = F.size("_spans") > 0
    changed = {"text": F.when(touched, rest).otherwise(F.col("document.text"))}
    if "n_chars" in docs.columns:
        length_type = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(touched, F.char_length(rest).cast(length_type)).otherwise(F.col("document.n_chars"))
    return cut.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) after repeated passages are removed from all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return remove_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("_kept")).alias("n_removed"),
        F.size("_spans").cast("bigint").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256"),
    )
