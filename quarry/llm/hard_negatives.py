"""Hard negatives for contrastive training, by exact scores from subset-sum tables.

A vector's components become integers, and a score is the integer inner product
with an anchor. The integers of all vectors are stored as bit planes: one byte
holds the same bit of eight neighbouring components. For each such group of
eight, an anchor has a table with the sum of its components over each of the 256
subsets. A byte of a plane names a subset, so a score is the sum of the table
entries that the bytes of each plane name, shifted by the weight of the plane.

Vectors and anchors are dealt into blocks of bounded size by a hash of their id.
Each pair of blocks is one unit of work, whatever labels or equal vectors they
hold, and leaves no more than the few best rows of each anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import work_dir

#: Vectors and anchors in a block, on average.
VECTOR_BLOCK = 4096
ANCHOR_BLOCK = 512
#: So many vectors are scored at a time, so that their scores stay in the processor's cache.
CHUNK = 128

_VECTORS = "block int, n int, planes int, ids binary, labels binary, bits binary"
_ANCHORS = "anchor_block int, a_n int, a_ids binary, a_labels binary, a_values binary, a_positives binary"
_SCORED = "anchor_id bigint, number int, positive_id bigint, positive_score bigint, id bigint, score bigint"


def integer_vectors(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, label, vector): rows with an id, a label and finite components, each component as floor(scale * x)."""
    x = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall(x, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.transform(x, lambda x: F.floor(x * scale)).alias("vector"),
    )


def sorted_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors by label and id, one row for each id, and which rows of the table they are.

    Vectors are filled up with zeros to a common length, a multiple of eight.
    """
    vectors = table["vector"].combine_chunks()
    lengths = np.asarray(vectors.value_lengths(), np.int64)
    matrix = np.zeros((len(lengths), -(-int(lengths.max(initial=0)) // 8) * 8), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(vectors.flatten(), np.int64)
    ids, labels = np.asarray(table["id"], np.int64), np.asarray(table["label"], np.int64)
    # Of an id with several rows, that with the smallest label and then the smallest vector counts.
    order = np.lexsort([*matrix.T[::-1], labels, ids])
    order = order[np.diff(ids[order], prepend=ids[order][:1] - 1) != 0]
    order = order[np.lexsort([ids[order], labels[order]])]
    return ids[order], labels[order], matrix[order], order


def bit_planes(matrix: np.ndarray) -> np.ndarray:
    """(plane, group of eight, row): the bits of each component in two's complement, the sign plane last."""
    planes = int(max(matrix.max(initial=0), -1 - matrix.min(initial=0))).bit_length() + 1
    groups = matrix.reshape(len(matrix), -1, 8)
    return np.stack([np.packbits(groups >> k & 1, axis=2, bitorder="little")[:, :, 0].T for k in range(planes)])


def subset_sums(anchors: np.ndarray, planes: int) -> np.ndarray:
    """(group of eight, subset, anchor): the sum of an anchor's components over each subset of a group."""
    most = int(np.abs(anchors).sum(axis=1).max(initial=0)) << planes
    if most >= 2**63:
        raise ValueError("scores do not fit into 64 bits")
    groups = anchors.astype(np.int32 if most < 2**31 else np.int64).reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 256, len(anchors)), groups.dtype)
    for j in range(8):
        np.add(sums[:, :1 << j], groups[:, j, None], out=sums[:, 1 << j:2 << j])
    return sums


def scores(sums: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """(anchor, vector): all inner products, from the subset sums and the bit planes."""
    out = np.empty((sums.shape[2], bits.shape[2]), sums.dtype)
    for start in range(0, bits.shape[2], CHUNK):
        some = bits[:, :, start:start + CHUNK]
        total = np.zeros((some.shape[2], sums.shape[2]), sums.dtype)
        for plane in range(len(some) - 1, -1, -1):
            for table, subsets in zip(sums, some[plane]):  # a longer vector's further components meet zeros
                total += table[subsets]
            total = -total << 1 if plane and plane == len(some) - 1 else total << 1 if plane else total
        out[:, start:start + CHUNK] = (total if len(some) > 1 else -total).T
    return out


def _pack_vectors(key: tuple, table: pa.Table) -> pa.Table:
    ids, labels, matrix, _ = sorted_matrix(table)
    bits = bit_planes(matrix)
    row = [key[0].as_py(), len(ids), len(bits), ids.tobytes(), labels.tobytes(), bits.tobytes()]
    return _table([[x] for x in row], _VECTORS)


def _pack_anchors(key: tuple, table: pa.Table) -> pa.Table:
    ids, labels, matrix, order = sorted_matrix(table)
    positives = b""
    if "positives" in table.column_names:  # of each anchor: how many, then their ids and scores
        lists = table["positives"].take(pa.array(order)).to_pylist()
        width = max(map(len, lists))
        filled = np.zeros((len(lists), 1 + 2 * width), np.int64)
        for row, found in zip(filled, lists):
            row[0] = len(found)
            row[1:1 + 2 * len(found)] = [x for p in found for x in (p["id"], p["score"])]
        positives = filled.tobytes()
    row = [key[0].as_py(), len(ids), ids.tobytes(), labels.tobytes(), matrix.tobytes(), positives]
    return _table([[x] for x in row], _ANCHORS)


def _table(columns: list, schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.table({name: pa.array(column, kinds[kind]) for column, (name, kind) in zip(columns, fields)})


def _unpack(table: pa.Table) -> tuple:
    row = table.to_pylist()[0]
    n, a_n = row["n"], row["a_n"]
    bits = np.frombuffer(row["bits"], np.uint8).reshape(row["planes"], -1, n)
    values = np.frombuffer(row["a_values"], np.int64).reshape(a_n, -1)
    longs = [np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "a_ids", "a_labels")]
    return *longs, bits, values, np.frombuffer(row["a_positives"], np.int64).reshape(a_n, -1)


def _first(ids: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best: higher values first, then smaller ids."""
    if len(values) > 4 * k:
        least = np.partition(values, len(values) - k)[len(values) - k]
        among = np.flatnonzero(values >= least)
        return among[np.lexsort([ids[among], -values[among]])[:k]]
    return np.lexsort([ids, -values])[:k]


def _dealt(rows: DataFrame, n: int, size: int, name: str) -> DataFrame:
    return rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(max(1, -(-n // size)))).cast("int"))


def _units(anchors: DataFrame, n_anchors: int, vectors: DataFrame, n_blocks: int):
    """One group for each pair of an anchor block and a vector block.

    Each side is repeated for the blocks of the other, and both are shuffled by
    the pair. Spark sizes a join by the rows before they are repeated, so without
    the hint it would send all repeated rows through the driver as a broadcast.
    """
    packed = _dealt(anchors, n_anchors, ANCHOR_BLOCK, "anchor_block").groupBy("anchor_block").applyInArrow(_pack_anchors, _ANCHORS)
    last_anchors = max(1, -(-n_anchors // ANCHOR_BLOCK)) - 1
    left = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    right = vectors.withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(last_anchors))))
    return left.join(right.hint("merge"), ["block", "anchor_block"]).groupBy("block", "anchor_block")


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", positives: int = 5, negatives: int = 5, least: int = 80,
                        most: int = 100, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor``.

    An anchor's positives are its best ``positives`` other rows with its label;
    for each, the negatives are the best ``negatives`` rows with another label
    whose score is between ``least`` and ``most`` percent of the positive's.
    Higher scores come first, and smaller ids among equal ones. Every row is
    scored; components count as floor(scale * x).

    Rows without an id, a label or a vector, or with a component that is null or
    not finite, take no part. Of rows with the same id, that with the smallest
    label and vector counts. Missing components of shorter vectors count as 0.
    An anchor without positives, or a positive without negatives, gives no row,
    and an empty table gives none. Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors, id_col, label_col, vector_col, scale)
    anchors = integer_vectors(vectors.where(is_anchor), id_col, label_col, vector_col, scale)
    n_anchors = vectors.where(is_anchor).count()
    n_blocks = max(1, -(-vectors.count() // VECTOR_BLOCK))
    path = work_dir(spark, "bit-planes")
    _dealt(rows, n_blocks * VECTOR_BLOCK, VECTOR_BLOCK, "block").groupBy("block").applyInArrow(
        _pack_vectors, _VECTORS).write.parquet(path)
    packed = spark.read.schema(_VECTORS).parquet(path)

    def score_positives(table: pa.Table) -> pa.Table:
        ids, labels, a_ids, a_labels, bits, values, _ = _unpack(table)
        found = []
        for label in np.intersect1d(labels, a_labels):
            mine, a_mine = (slice(*np.searchsorted(x, [label, label + 1])) for x in (labels, a_labels))
            same = scores(subset_sums(values[a_mine], len(bits)), bits[:, :, mine])
            for anchor, row in zip(a_ids[a_mine], same):
                others = ids[mine] != anchor
                near_ids, near = ids[mine][others], row[others]
                best = _first(near_ids, near, positives)
                found += [(anchor, 0, 0, 0, i, s) for i, s in zip(near_ids[best], near[best])]
        return _table(list(zip(*found)) or [[]] * 6, _SCORED)

    def score_negatives(table: pa.Table) -> pa.Table:
        ids, labels, a_ids, a_labels, bits, values, found_positives = _unpack(table)
        found = []
        for anchor, label, row, known in zip(a_ids, a_labels, scores(subset_sums(values, len(bits)), bits), found_positives):
            pairs = known[1:1 + 2 * known[0]].reshape(-1, 2)
            hundredfold = row.astype(np.int64) * 100
            able = (hundredfold >= least * pairs[:, 1].min()) & (hundredfold <= most * pairs[:, 1].max())
            able[slice(*np.searchsorted(labels, [label, label + 1]))] = False
            able = np.flatnonzero(able)
            able = able[np.lexsort([ids[able], -row[able]])]
            for number, (positive, score) in enumerate(pairs):
                fits = (hundredfold[able] >= least * score) & (hundredfold[able] <= most * score)
                chosen = able[np.flatnonzero(fits)[:negatives]]
                found += [(anchor, number, positive, score, i, s) for i, s in zip(ids[chosen], row[chosen])]
        return _table(list(zip(*found)) or [[]] * 6, _SCORED)

    near = _units(anchors, n_anchors, packed, n_blocks).applyInArrow(score_positives, _SCORED)
    best = _best(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))),
                    lambda p: F.struct(p["id"].alias("id"), p["score"].alias("score"))).alias("positives"))
    hard = _units(anchors.join(best, "id"), n_anchors, packed, n_blocks).applyInArrow(score_negatives, _SCORED)
    return _best(hard, ["anchor_id", "number"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
