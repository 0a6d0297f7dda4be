"""Training on labelled documents: who may be learned from, and how a fitted model reaches every task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import ids_and_texts

#: At most this many labelled documents are read to fit a classifier.
SAMPLE_SIZE = 8000


def held_out(id_column: Column) -> Column:
    """True for the fifth of all ids that no model learns from: crc32 of the id as text is a multiple of 5."""
    return F.coalesce(F.pmod(F.crc32(id_column.cast("string")), F.lit(5)) == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int = SAMPLE_SIZE) -> DataFrame:
    """(doc_id, text, label): at most ``size`` labelled documents that are not held out, chosen by a hash of their id.

    Rows without an id or a label are left out. Of an id with several labels
    the largest counts, and of one with several texts the first in order.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    chosen = (
        known.groupBy("doc_id").agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    )
    # The broadcast has at most `size` rows.
    return ids_and_texts(docs).join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("label").alias("label"))


def fit_in_one_task(sample: DataFrame, fit: Callable[[list[bytes], np.ndarray], np.ndarray]) -> np.ndarray:
    """Fits a model on the bounded sample in a task of its own; ``fit`` returns its weights as 32-bit floats."""
    def run(batches):
        texts, labels = [], []
        for batch in batches:
            texts += batch.column("text").cast(pa.binary()).to_pylist()
            labels += batch.column("label").to_pylist()
        weights = fit(texts, np.array(labels, np.float64)) if texts else np.zeros(0)
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()], pa.binary())], names=["weights"])

    ordered = sample.repartition(1).sortWithinPartitions("doc_id")
    fitted = ordered.mapInArrow(run, "weights binary").first()
    return np.frombuffer(fitted["weights"] if fitted else b"", "<f4")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
