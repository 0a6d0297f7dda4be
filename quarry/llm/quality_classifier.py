"""Text quality, by logistic regression over hashed word n-grams.

The features of a text are its words and pairs of neighbours, once as they are
and once by their shape (``Aa``, ``a***``), so that a word never seen before
still counts. A pair of equal words has a feature of its own. The weights are
trained with follow-the-regularised-leader updates, which leave most of them at
exactly zero. The score is the sparse dot product of features and weights.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labelled import SAMPLE_SIZE, fit_in_one_task, held_out, labelled_sample, sigmoid
from quarry.llm.texts import WordHashes, ids_and_texts, map_texts, mixed
from quarry.session import read_table

TABLE_BITS = 20
#: Letters, capitals and digits of ASCII and all other scripts as one character each; symbols as they are.
SHAPES = bytes(ord("a") if b >= 128 or chr(b).islower() else ord("A") if chr(b).isupper()
               else ord("0") if chr(b).isdigit() else b for b in range(256))


def distinct_words(texts: Sequence[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of all texts; for each word of each text, its text's number and its place among them."""
    lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).view(pa.large_string()))
    text, words = pc.list_parent_indices(lists), lists.flatten()
    found = pc.not_equal(pc.binary_length(words), 0)  # white space at the ends of a text leaves an empty word there
    coded = words.filter(found).dictionary_encode()
    distinct = coded.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
    return distinct, text.filter(found).to_numpy(), coded.indices.to_numpy()


def shapes_of(words: Sequence[bytes]) -> list[bytes]:
    """Each word with its characters by kind, and runs of a kind as one; no word may hold a line break."""
    if not words:
        return []
    kinds = np.frombuffer(b"\n".join(words).translate(SHAPES), np.uint8)
    first_of_run = np.append(True, kinds[1:] != kinds[:-1])
    return kinds[first_of_run].tobytes().split(b"\n")


class ShapeHashes(WordHashes):
    """The hash of each word's shape."""

    def of(self, texts: Sequence[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        return super().of([shapes_of(words) for words in texts])


class Features:
    """The hashed n-grams of texts with the square root of their share in their text."""

    def __init__(self):
        self.words, self.shapes = WordHashes(), ShapeHashes()

    def of(self, texts: Sequence[bytes], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text number, slot in the table, value) of each n-gram, of those that ``wanted`` marks."""
        distinct, text, place = distinct_words(texts)
        words, shapes = self.words.of([distinct])[0][place], self.shapes.of([distinct])[0][place]
        pair = np.flatnonzero(text[1:] == text[:-1])
        again = pair[words[pair] == words[pair + 1]]
        grams = [(text, words + np.uint64(1)), (text, shapes + np.uint64(2)), (text[again], np.full(len(again), 3, np.uint64))]
        for kind, hashes in ((4, words), (5, shapes)):
            grams.append((text[pair], mixed(hashes[pair] + np.uint64(kind)) + hashes[pair + 1]))
        keys = []
        for number, hashes in grams:
            slots = (mixed(hashes) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            if wanted is not None:
                number, slots = number[wanted[slots]], slots[wanted[slots]]
            keys.append((number << TABLE_BITS) | slots)
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        number = keys >> TABLE_BITS
        return number, keys & ((1 << TABLE_BITS) - 1), np.sqrt(counts / np.bincount(text)[number])


def fit(texts: Sequence[bytes], labels: np.ndarray, passes: int = 4, rate: float = 0.3, smoothing: float = 1.0,
        sparse: float = 0.05, ridge: float = 0.5) -> np.ndarray:
    """The weight of each slot of the table, and the constant at the end, after ``passes`` over the sample."""
    size = 1 << TABLE_BITS
    features, rows = Features(), []
    for i in range(0, len(texts), 500):
        number, slots, values = features.of(texts[i:i + 500])
        cuts = np.searchsorted(number, np.arange(1, len(texts[i:i + 500])))
        rows += [(np.append(s, size), np.append(v, 1.0)) for s, v in zip(np.split(slots, cuts), np.split(values, cuts))]
    lead, squares = np.zeros((2, size + 1))

    def weights(slots):
        z = lead[slots]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - sparse * (slots < size), 0)
        return -shrunk / ((smoothing + np.sqrt(squares[slots])) / rate + ridge)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slots, values = rows[i]
            weight = weights(slots)
            slope = (sigmoid(weight @ values) - labels[i]) * values
            grown = squares[slots] + slope**2
            lead[slots] += slope - (np.sqrt(grown) - np.sqrt(squares[slots])) / rate * weight
            squares[slots] = grown
    return weights(np.arange(size + 1))


def score_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score): the probability that each whole text is of good quality.

    Null texts and those without words get the score that the constant gives.
    Without weights, as when no document had a label, every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 4 MB, set by TABLE_BITS

    def compute():
        table = shared.value if len(shared.value) else np.zeros((1 << TABLE_BITS) + 1)
        marked, features = table[:-1] != 0, Features()

        def score(texts):
            number, slots, values = features.of(texts, marked)
            return [sigmoid(np.bincount(number, table[slots] * values, len(texts)) + table[-1])]

        return score

    return map_texts(ids_and_texts(docs), compute, "score double")


def train(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> np.ndarray:
    """Weights learned from at most ``sample_size`` documents with a label in ``labels.quality``."""
    return fit_in_one_task(labelled_sample(docs, labels, "quality", sample_size), fit)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; a score of 0.3 or more predicts good quality."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_texts(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
