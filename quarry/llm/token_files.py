"""Lengths of the documents in flat token files that have no index.

A flat file is nothing but token ids, with the id of an end-of-document token
after each document. The files are searched for it in blocks, each with one
vectorised comparison. A block knows where its documents end, but not where the
first one began; a prefix scan over the blocks of a file, which takes the last
end before each block, stitches such documents together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def document_lengths(spark: SparkSession, path: str, end_id: int, token_bytes: int = 4,
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, doc_no, start, n_tokens, ended): the documents of every file under ``path``.

    ``doc_no`` counts from 0 in each file, ``start`` is the place of the first
    token, and ``n_tokens`` leaves out the end token. Two end tokens in a row
    enclose an empty document. Tokens after the last end make a document that has
    not ``ended``. Tokens are little-endian unsigned integers. A file is read by
    one task, so token files should be written in parts of some 100 MB; Spark
    reads none of 2 GB or more.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.frombuffer(content.as_buffer(), f"<u{token_bytes}")
                for first in range(0, len(tokens), block_tokens):
                    block = tokens[first:first + block_tokens]
                    ends = np.flatnonzero(block == end_id) + first
                    columns = [pa.array([file]), pa.array([first // block_tokens]), pa.array([ends.tolist()], pa.list_(pa.int64())),
                               pa.array([first + len(block)])]
                    yield pa.RecordBatch.from_arrays(columns, names=["file", "block", "ends", "stop"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    blocks = files.mapInArrow(search, "file string, block bigint, ends array<bigint>, stop bigint")
    in_order = Window.partitionBy("file").orderBy("block")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocks.select(
        "file", "ends", "stop", F.lead("block").over(in_order).isNull().alias("last"),
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("previous"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("earlier"),
    )
    # The end of the file closes a document that has no end token.
    open_tokens = F.col("last") & (F.coalesce(F.array_max("ends"), F.col("previous")) < F.col("stop") - 1)
    ends = F.when(open_tokens, F.array_append("ends", F.col("stop"))).otherwise(F.col("ends"))
    found = scanned.select("file", "stop", "previous", "earlier", ends.alias("ends")).select(
        "file", "stop", "previous", "earlier", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("previous")).otherwise(F.get("ends", F.col("i") - 1)) + 1
    return found.select("file", (F.col("earlier") + F.col("i")).alias("doc_no"), start.alias("start"),
                        (F.col("end") - start).alias("n_tokens"), (F.col("end") < F.col("stop")).alias("ended"))
