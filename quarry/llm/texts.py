"""Whole texts in, columns out: the Arrow plumbing that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Texts are handled in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 4_000_000


def ids_and_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text): the two columns alone, with a null text as an empty one."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def groups_of_texts(batches: Iterator[pa.RecordBatch], text: int = 1) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with the UTF-8 bytes of their texts, at most GROUP_BYTES or one text each."""
    for batch in batches:
        texts = batch.column(text).cast(pa.binary())
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + GROUP_BYTES, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start).to_pylist()
            start = stop


def map_texts(docs: DataFrame, compute: Callable[[], Callable[[list[bytes]], Sequence]], columns: str) -> DataFrame:
    """``doc_id`` and the columns that a function makes of each text.

    ``docs`` has the columns of :func:`ids_and_texts`. ``compute`` is called
    once in each task and gives the function, which takes a list of texts and
    returns one array for each column declared in ``columns``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        for batch, texts in groups_of_texts(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(a) for a in function(texts))], names=names
            )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, {columns}"
    names = ["doc_id", *(c.split()[0] for c in columns.split(","))]
    return docs.mapInArrow(run, schema)


class WordHashes(dict):
    """The 64-bit hash of each word asked for; forgets all of them after ``limit`` words."""

    def __init__(self, limit: int = 400_000):
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value

    def of(self, texts: Sequence[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of the words of all texts in a row, and where each text begins (one more at the end)."""
        starts = np.concatenate([[0], np.cumsum([len(w) for w in texts], dtype=np.int64)]).astype(np.int64)
        hashes = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.uint64, int(starts[-1]))
        return hashes, starts


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values, so that sums and single bits of the results are as good as random."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each position on; the last n-1 positions have none."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = mixed(out + hashes[i:i + count]) + np.uint64(i)
    return out
