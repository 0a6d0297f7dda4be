"""Near copies: documents whose sets of word shingles have a high Jaccard similarity, found exactly.

Documents with equal sets form a class, and classes are compared instead of
documents. Two sets that are similar enough differ in at most D shingles, D
depending on their size. So for each band of sizes the shingles are hashed into
segments. Matching a segment exactly rules out one difference; matching it up to
one deleted shingle rules out two. With D + 1 ruled out in all, two similar sets
must match in some segment (pigeonhole principle), and each segment's subset,
with its one-deletion neighbourhood where the band has any, becomes an index key.

Subsets of one shingle or none match by chance. :func:`allocation` therefore adds
segments until a set can do without such subsets; the few sets that have more of
them than that also match each other by them. For each band it chooses the mix of
exact and one-deletion segments with the fewest expected keys and false matches.

Sets with a common key are candidates. Most false ones go by a parity sketch: each
shingle flips one bit, so two sets differ in at least as many shingles as their
sketches do in bits. The pairs that are left tie sets into clusters, and inside a
cluster every pair is verified by its shingles. Both steps go through large
groups block against block, and return no more links than join their members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.filters import look_up
from quarry.llm.tables import written
from quarry.llm.texts import WordHashes, groups_of_texts, ids_and_texts, map_texts, mixed, word_ngrams
from quarry.operators.graph import connected_components
from quarry.session import read_table, reliable_checkpoint

SHINGLE_WORDS = 4
#: Least Jaccard similarity of linked documents, in hundredths.
SIMILARITY = 85
#: Shingles in a block of a cluster; two blocks are compared at a time.
BLOCK_SHINGLES = 2_000_000
#: Sets of a key that are compared in one task.
BLOCK_SETS = 4000
#: What a set that needs its smallest subsets costs, in keys.
FALSE_MATCHES = 300


def shingles(texts: list[bytes], hashes: WordHashes, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit shingle hashes of all texts in a row, and where each text begins (one more at the end)."""
    split = [t.lower().split() for t in texts]
    codes, starts = hashes.of(split)
    sets = []
    for start, stop in zip(starts, starts[1:]):
        # Fewer words than a shingle has count as one shingle.
        sets.append(np.unique(word_ngrams(codes[start:stop], max(1, min(words, stop - start)))))
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def set_keys(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set, as signed integers."""
    sums = np.append(np.uint64(0), np.cumsum(mixed(values)))
    sizes = np.diff(starts).astype(np.uint64)
    return mixed(sums[starts[1:]] - sums[starts[:-1]] + sizes).view(np.int64)


@lru_cache(maxsize=None)
def band_starts(similarity: int, largest: int) -> np.ndarray:
    """Smallest set size of each band; similar sets lie in one band or in two neighbours."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, (starts[-1] - 1) * 100 // similarity + 1))
    return np.array(starts)


def poisson_at_most(mean: float, most: int) -> float:
    return sum(math.exp(i * math.log(mean) - mean - math.lgamma(i + 1)) for i in range(most + 1)) if mean else 1.0


@lru_cache(maxsize=None)
def allocation(smallest: int, largest: int, similarity: int) -> tuple[int, int, int]:
    """(segments matched up to one deletion, segments matched exactly, spare) for sets of the given sizes.

    ``spare`` is how many of the ruled-out differences may come from subsets too small to index.
    """
    differences = (100 - similarity) * 2 * largest // (100 + similarity)
    if not differences:
        return 0, 0, 0  # only equal sets are similar enough
    best = (math.inf, 0, 0, 0)
    for loose in range(min(4, differences // 2 + 1) + 1):
        spare = 0
        while spare <= differences + 4:
            exact = max(0, differences + 1 + spare - 2 * loose)
            filled = smallest / (loose + exact)
            small = exact * poisson_at_most(filled, 1) + 2 * loose * poisson_at_most(filled, 2)
            short = 1 - poisson_at_most(small, spare)
            best = min(best, (exact + loose * (1 + filled) + FALSE_MATCHES * short, loose, exact, spare))
            spare += 1 + spare // 4
    return best[1:]


def index_keys(values: np.ndarray, starts: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """(set number, key) for the segments of each set, in its own band and the next."""
    sizes = np.diff(starts)
    bounds = band_starts(similarity, 2 * int(sizes.max(initial=1)) + 8)
    band = np.searchsorted(bounds, sizes, side="right") - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    found = []
    for ahead in (0, 1):
        scheme = band + ahead
        plans = {b: allocation(int(bounds[max(b - 1, 0)]), int(bounds[b + 1]) - 1, similarity) for b in set(scheme[sizes > 0])}
        loose, exact, spare = np.array([plans.get(b, (0, 0, 0)) for b in scheme], np.int64).reshape(-1, 3).T
        segments = loose + exact
        first = np.concatenate([[0], np.cumsum(segments)])
        part = np.flatnonzero(segments[owner])
        number, x = owner[part], mixed(values[part] + scheme[owner[part]].astype(np.uint64))
        segment = (x >> np.uint64(20)) % segments[number].astype(np.uint64)
        slot = first[number] + segment.astype(np.int64)
        # Sums of 64-bit numbers in halves, which floats hold exactly.
        low, high = (np.bincount(slot, half.astype(float), first[-1]).astype(np.uint64)
                     for half in (x & np.uint64(0xFFFFFFFF), x >> np.uint64(32)))
        total, held = low + (high << np.uint64(32)), np.bincount(slot, minlength=first[-1])
        of = np.repeat(np.arange(len(sizes)), segments)
        place = np.arange(first[-1]) - first[of]
        is_loose = place < loose[of]
        at_risk = np.bincount(of, (held <= 1 + is_loose) * (1 + is_loose), len(sizes))
        needs_small = at_risk > spare
        seed = mixed((scheme[of].astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64))
        use = (held > 1) | needs_small[of]
        found.append((of[use], mixed(total[use] + seed[use])))
        fewer = is_loose[slot] & ((held[slot] > 2) | needs_small[number])
        found.append((number[fewer], mixed(total[slot[fewer]] - x[fewer] + seed[slot[fewer]])))
    return tuple(map(np.concatenate, zip(*found)))


def distinct_rows(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The (key, set) rows without repeats, as signed integers.

    Every set keeps all its keys: one that is unlike most sets with a key can still be similar to another of them.
    """
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))[:len(keys)]
    return keys[new].view(np.int64), sets[new]


def links(values: np.ndarray, starts: np.ndarray, side: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Pairs of similar sets, as few as join the same sets; with two sides, pairs across them."""
    sizes, size = np.diff(starts), len(starts) - 1
    parent = list(range(size))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    owner = np.repeat(np.arange(size), sizes)
    order = np.argsort(values, kind="stable")
    code = np.empty(len(values), np.int64)
    code[order] = np.cumsum(np.append(0, values[order][1:] != values[order][:-1]))
    begins = np.searchsorted(code[order], np.arange(code.max(initial=-1) + 2))
    holders, across, found = owner[order], side.min() != side.max(), []
    for i in range(size):
        if across and side[i] == side.max():
            continue
        codes = code[starts[i]:starts[i + 1]]
        counts = begins[codes + 1] - begins[codes]
        at = np.arange(counts.sum()) + np.repeat(begins[codes] - np.cumsum(counts) + counts, counts)
        common = np.bincount(holders[at], minlength=size)
        similar = 100 * common >= similarity * (sizes + sizes[i] - common)
        similar &= (side != side[i]) if across else (np.arange(size) > i)
        for j in np.flatnonzero(similar).tolist():
            if root(i) != root(j):
                parent[root(j)] = root(i)
                found.append((i, j))
    return found


def sketches(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """A parity sketch of each set, with 0.75 to 1.5 bits for each shingle and at least 64."""
    found = []
    for start, stop in zip(starts, starts[1:]):
        bits = max(64, 1 << int(3 * (stop - start) // 4).bit_length())
        flips = np.bincount((mixed(values[start:stop]) % np.uint64(bits)).astype(np.int64), minlength=bits)
        found.append(np.packbits(flips % 2 == 1, bitorder="little").tobytes())
    return found


def folded(sketch: bytes, size: int) -> np.ndarray:
    """The sketch that a set would have with ``size`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, size // 8), axis=0)


def candidates_in_order(keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray, sketch: list[bytes],
                        similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs with a common key whose sketches allow them to be similar; ``keys`` are sorted.

    A pair that others already tie together is left out.
    """
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    lengths = np.array([len(x) for x in sketch])
    shared = np.repeat(np.minimum.reduceat(lengths, begins), np.diff(np.append(begins, len(keys)))) if len(keys) else lengths
    pairs = []
    for size in np.unique(shared).tolist():
        rows = np.flatnonzero(shared == size)
        bits = np.stack([folded(sketch[i], size) for i in rows])
        key, count, label = keys[rows], sizes[rows], np.arange(len(rows))
        step, left = 1, np.arange(len(rows) - 1)
        while len(left):
            left = left[left + step < len(rows)]
            left = left[key[left] == key[left + step]]
            new = left[label[left] != label[left + step]]
            apart = np.bitwise_count(bits[new] ^ bits[new + step]).sum(axis=1, dtype=np.int64)
            new = new[(100 + similarity) * apart <= (100 - similarity) * (count[new] + count[new + step])]
            pairs.append((ids[rows[new]], ids[rows[new + step]]))
            ends = np.sort([label[new], label[new + step]], axis=0)
            np.minimum.at(label, ends[1], ends[0])
            while len(new) and (label[label] != label).any():  # until every row has the label of its whole group
                label = label[label]
            step += 1
    return tuple(map(np.concatenate, zip(*pairs))) if pairs else (ids[:0], ids[:0])


def block_pairs(rows: DataFrame, sized: DataFrame, group: str, weight: Column, most: int) -> DataFrame:
    """``rows`` once for each pair of blocks they are needed in, with the columns ``left`` and ``right``.

    A group is dealt into blocks of about ``most`` by the weights of its rows in ``sized``; all its pairs meet in some
    pair of blocks. Weights are summed before the shuffle, and only the sums of groups with several blocks are joined back.
    """
    large = sized.groupBy(group).agg(F.ceil(F.sum(weight) / most).cast("int").alias("_blocks")).where("_blocks > 1")
    dealt = rows.join(large, group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("_blocks")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return dealt.select("*", F.least("block", "_other").alias("left"), F.greatest("block", "_other").alias("right")).drop(
        "_blocks", "_other")


def possible_links(keys: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """(src, dst): sets of the table (key, set_id) that share a key and may be similar by their sketches."""
    every = Window.partitionBy("key")
    shared = keys.withColumn("_more", F.min("set_id").over(every) < F.max("set_id").over(every)).where("_more").drop("_more").distinct()
    shared = written(shared, "shared-keys")  # a small part of all keys
    rows = block_pairs(shared, shared, "key", F.lit(1), BLOCK_SETS).join(sets, "set_id").select(
        F.xxhash64("key", "left", "right").alias("key"), "set_id", "n_shingles", "sketch")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Takes rows in the order of their key; the last key of a batch waits for the next batch."""
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            keys = table["key"].to_numpy()
            ready = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            held = table.slice(ready)
            yield compared(table.slice(0, ready))
        if held is not None:
            yield compared(held)

    def compared(table: pa.Table) -> pa.RecordBatch:
        pairs = candidates_in_order(*(table[c].to_numpy() for c in ("key", "set_id", "n_shingles")),
                                    table["sketch"].to_pylist(), similarity)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], names=["src", "dst"])

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "src bigint, dst bigint")


def verified_links(texts: DataFrame, clusters: DataFrame, words: int, similarity: int, block_shingles: int) -> DataFrame:
    """(src, dst): links between the sets of each cluster; ``clusters`` has doc_id, set_id, n_shingles, cluster."""
    # Of the other texts only false alarms of the filter are shuffled.
    wanted = look_up(texts, "doc_id", clusters.select("doc_id"), "_wanted").where("_wanted").drop("_wanted")
    rows = wanted.join(clusters.hint("shuffle_hash"), "doc_id").select("set_id", "text", "cluster", "n_shingles")

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch, group in groups_of_texts(batches):
            values, starts = shingles(group, hashes, words)
            sets = [values[a:b].tobytes() for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.binary()), *batch.columns[2:]], names=batch.schema.names)

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("set_id")
        sets = [np.frombuffer(x, np.uint64) for x in group["text"].to_pylist()]
        starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        found = links(np.concatenate(sets), starts, group["block"].to_numpy(), similarity)
        ids = group["set_id"].to_pylist()
        return pa.table({"src": pa.array([ids[i] for i, _ in found], pa.int64()),
                         "dst": pa.array([ids[j] for _, j in found], pa.int64())})

    sets = rows.mapInArrow(with_shingles, "set_id bigint, text binary, cluster bigint, n_shingles bigint")
    return block_pairs(sets, clusters, "cluster", F.col("n_shingles"), block_shingles).groupBy("cluster", "left", "right").applyInArrow(
        compare, "src bigint, dst bigint")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                similarity: int = SIMILARITY, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id): each document with the smallest id that links lead to.

    Two documents link when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``similarity`` hundredths. ASCII capitals count as small
    letters, and ASCII white space parts words. A text with fewer words is one
    shingle. Null texts and those without words have no shingle and link with
    nothing. Repeated rows stay; an empty table gives no rows; other columns are
    not read.
    """
    texts = ids_and_texts(docs, id_col, text_col)
    # Ids may be null or repeated: with a hash of the text they name a row; null ids come last.
    row = F.struct(F.isnull("doc_id").alias("none"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    texts = texts.select(row.alias("doc_id"), "text")

    def describe():
        hashes = WordHashes()

        def compute(group):
            values, starts = shingles(group, hashes, words)
            return [np.diff(starts), set_keys(values, starts), pa.array(sketches(values, starts), pa.binary())]

        return compute

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for _, group in groups_of_texts(batches):
            values, starts = shingles(group, hashes, words)
            number, keys = index_keys(values, starts, similarity)
            columns = distinct_rows(keys, set_keys(values, starts)[number])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "set_id"])

    sets = reliable_checkpoint(map_texts(texts, describe, "n_shingles bigint, set_id bigint, sketch binary"))
    firsts = reliable_checkpoint(sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))
    keys = texts.mapInArrow(index, "key bigint, set_id bigint")
    tied = connected_components(written(possible_links(keys, firsts.drop("doc_id"), similarity), "candidates"))
    firsts = firsts.drop("sketch")
    clusters = reliable_checkpoint(firsts.join(tied.select(F.col("id").alias("set_id"), F.col("component").alias("cluster")), "set_id"))
    found = written(verified_links(texts, clusters, words, similarity, block_shingles), "links")
    joined = firsts.join(connected_components(found).withColumnRenamed("id", "set_id"), "set_id", "left")
    joined = joined.withColumn("component", F.coalesce("component", "set_id"))
    smallest = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = joined.join(smallest, "component").select("set_id", "component_id")
    linked = sets.where("n_shingles > 0").join(classes, "set_id").select("doc_id", "n_shingles", "component_id")
    alone = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("doc_id.id").alias("doc_id"), "n_shingles", F.col("component_id.id").alias("component_id"))


def keep_one_of_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id, and all its columns."""
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("_id"), "text", F.struct("*").alias("_row"))
    groups = near_copies(rows, id_col="_id", **options)
    first = reliable_checkpoint(groups.where("doc_id <=> component_id").groupBy(F.col("doc_id").alias("_id")).agg(
        F.count(F.lit(1)).alias("_n")))
    once = rows.join(first.where("_n = 1"), "_id", "left_semi")
    again = rows.join(first.where("_n > 1"), "_id", "left_semi").dropDuplicates(["_id"])  # rows that are repeated as a whole
    return once.unionByName(again).select("_row.*")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the near copies it belongs to."""
    return near_copies(read_table(spark, data_dir, "documents"))
