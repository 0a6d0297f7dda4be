"""Toxic texts, by a linear classifier over character n-grams.

Each n-gram that a text holds is a feature. Its value is the naive Bayes
log-count ratio: how much more often toxic texts of the sample hold it than
others. A logistic regression over these scaled features gives the score. Most
n-grams say little, so only the strongest keep a weight; scoring a text then
means one table lookup for each of its characters.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labelled import SAMPLE_SIZE, fit_in_one_task, held_out, labelled_sample, sigmoid
from quarry.llm.texts import ids_and_texts, map_texts
from quarry.session import read_table

#: Lengths of the n-grams in bytes, and the size of the table they are hashed to.
LENGTHS = (6, 8)
TABLE_BITS = 20
#: So many features keep a weight; each must stand in MIN_TEXTS texts of the sample.
FEATURES = 20_000
MIN_TEXTS = 4
#: The sample is read in parts of so many bytes; n-grams take some hundred times that in memory.
PART_BYTES = 1_000_000
#: ASCII letters in lower case; other ASCII characters but digits as spaces.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def ngrams(texts: Sequence[bytes], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The texts' numbers and the distinct n-grams of each, of those that ``wanted`` marks in the table."""
    padded = [b" " + t.translate(PLAIN) + b" " for t in texts]
    codes = np.frombuffer(b"".join(padded), np.uint8).astype(np.uint64)
    ends = np.cumsum([len(t) for t in padded])
    found = []
    for length in LENGTHS:
        grams = np.zeros(max(0, len(codes) - length + 1), np.uint64)
        for i in range(length):
            grams = (grams << np.uint64(8)) | codes[i:i + len(grams)]
        slots = ((grams + np.uint64(length)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        at = np.arange(len(slots)) if wanted is None else np.flatnonzero(wanted[slots])
        text = np.searchsorted(ends, at, side="right")
        inside = at + length <= ends[text]
        found.append((text[inside] << TABLE_BITS) | slots[at[inside]])
    keys = np.unique(np.concatenate(found))
    return keys >> TABLE_BITS, keys & ((1 << TABLE_BITS) - 1)


def in_parts(texts: Sequence[bytes]) -> list[range]:
    """The texts' numbers in runs of at most PART_BYTES bytes, or of one text."""
    parts, size = [range(0)], 0
    for i, text in enumerate(texts):
        size += len(text)
        if size > PART_BYTES and len(parts[-1]):
            parts.append(range(i, i))
            size = len(text)
        parts[-1] = range(parts[-1].start, i + 1)
    return parts


def fit(texts: Sequence[bytes], labels: np.ndarray, rounds: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """The weight of each n-gram in the table, and the constant at the end.

    The texts are read twice: to count all n-grams, and to list the chosen ones. Only these are held in memory.
    """
    size, parts = 1 << TABLE_BITS, in_parts(texts)
    toxic, held = np.zeros((2, size))
    for part in parts:
        row, slot = ngrams(texts[part.start:part.stop])
        toxic += np.bincount(slot, labels[row + part.start], size)
        held += np.bincount(slot, minlength=size)
    ratio = np.log((toxic + 1) / (labels.sum() + 2)) - np.log((held - toxic + 1) / ((1 - labels).sum() + 2))
    expected = held * labels.mean()
    surprise = np.where(held >= MIN_TEXTS, (toxic - expected)**2 / np.maximum(expected * (1 - labels.mean()), 1e-9), 0)
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:FEATURES])
    number = np.full(size, -1, np.int32)
    number[chosen] = np.arange(len(chosen))
    rows, columns = [], []
    for part in parts:
        row, slot = ngrams(texts[part.start:part.stop], number >= 0)
        rows.append((row + part.start).astype(np.int32))
        columns.append(number[slot])
    rows, columns, ratio = np.concatenate(rows), np.concatenate(columns), ratio[chosen]
    weights, mean, spread = np.zeros((3, len(chosen) + 1))
    weights[-1] = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    for step in range(1, rounds + 1):  # Adam over the whole sample
        scaled = weights[:-1] * ratio
        error = sigmoid(np.bincount(rows, scaled[columns], len(texts)) + weights[-1]) - labels
        slope = np.append(np.bincount(columns, error[rows], len(chosen)) * ratio, error.sum()) / len(texts)
        slope[:-1] += penalty * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    table = np.zeros(size + 1)
    table[chosen], table[-1] = weights[:-1] * ratio, weights[-1]
    return table


def score_texts(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, score): the probability that each whole text is toxic.

    Null and empty texts get the score of a text without any n-gram. Without
    weights, as when no document had a label, every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 4 MB, set by TABLE_BITS

    def compute():
        table = shared.value if len(shared.value) else np.append(np.zeros(1 << TABLE_BITS), -np.inf)
        marked = table[:-1] != 0

        def score(texts):
            text, slot = ngrams(texts, marked)
            total = np.bincount(text, table[slot], len(texts)) + table[-1]
            return [np.where(np.isinf(total), 0.0, sigmoid(total))]

        return score

    return map_texts(ids_and_texts(docs, id_col), compute, "score double")


def train(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> np.ndarray:
    """Weights learned from at most ``sample_size`` documents with a label in ``labels.toxic``."""
    return fit_in_one_task(labelled_sample(docs, labels, "toxic", sample_size), fit)


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with a score below ``least``, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return score_texts(rows, train(docs, labels), "row").where(F.col("score") < least).select("doc_id.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; a score of 0.5 or more predicts a toxic text."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_texts(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
