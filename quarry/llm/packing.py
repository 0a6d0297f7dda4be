"""Training sequences that mix sources in fixed proportions.

The documents of each source form a queue. The queues are served in windows of
many sequences. In each window a queue is due its share of the tokens; what it
is due beyond whole tokens is carried to the next window as its deficit. So at
the end of any window no queue is a full token away from its target. A queue
that runs dry leaves its share to the others.

With that rule the number of tokens that a queue has been served by the end of a
window follows from the totals of the queues alone (:class:`Schedule`). Every
document can therefore find its own places: no task has to wait for the deficits
of another, and no queue has to pass through one task. The windows are laid end
to end and cut into sequences, so only the very last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bpe import ByteBpe, read_vocabulary
from quarry.llm.tables import written
from quarry.llm.texts import groups_of_texts
from quarry.session import read_table, work_dir

SEQUENCE_TOKENS = 1024
WINDOW_SEQUENCES = 64
#: This many sources have a queue each, those with a target first, then the largest; all others share one more.
MAX_QUEUES = 1000


class Schedule:
    """How many tokens of each queue the first windows hold.

    ``totals`` are the tokens of the queues and ``weights`` their target shares
    on any scale. Time runs so that a queue is due ``weight`` tokens a unit
    until it is empty; windows end when all queues together are due a multiple
    of ``window`` tokens.
    """

    def __init__(self, totals: np.ndarray, weights: np.ndarray, window: int):
        self.totals, self.weights, self.window = totals, weights, window
        self.count = max(1, -(-int(totals.sum()) // window))
        ends = np.unique(np.concatenate([[0.0], totals / weights]))
        self.times = ends
        self.due = np.array([np.minimum(totals, weights * t).sum() for t in ends])
        self._served: dict[int, np.ndarray] = {}

    def served(self, windows: int) -> np.ndarray:
        """Tokens of each queue in the first ``windows`` windows."""
        if windows >= self.count:
            return self.totals
        if windows not in self._served:
            if len(self._served) > 10_000:
                self._served.clear()
            time = np.interp(windows * self.window, self.due, self.times)
            self._served[windows] = np.minimum(self.totals, np.floor(self.weights * time)).astype(np.int64)
        return self._served[windows]

    def runs(self, queue: int, start: int, stop: int) -> Iterator[tuple[int, int]]:
        """(position, length) of the runs in which the tokens from ``start`` to ``stop`` of a queue are served."""
        due = np.minimum(self.totals, self.weights * (start / self.weights[queue])).sum()
        window = min(self.count - 1, int(due) // self.window)
        while self.served(window)[queue] > start:
            window -= 1
        while start < stop:
            while self.served(window + 1)[queue] <= start:
                window += 1
            before, after = self.served(window), self.served(window + 1)
            length = min(stop, int(after[queue])) - start
            base = int(before.sum() + (after - before)[:queue].sum())
            yield base + start - int(before[queue]), length
            start += length


def token_table(docs: DataFrame, vocabulary: str, end_id: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """(doc_id, source, part, before, n, ids), written to the shared folder: each document's ids and ``end_id``.

    ``before`` counts the tokens of the same source earlier in the same ``part``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, seen = ByteBpe(shared.value), TaskContext.get().partitionId(), {}
        for batch, texts in groups_of_texts(batches):
            ids = [np.append(bpe.encode(t.decode()), np.uint32(end_id)).astype("<u4") for t in texts]
            before = []
            for source, tokens in zip(batch.column(2).to_pylist(), ids):
                before.append(seen.get(source, 0))
                seen[source] = before[-1] + len(tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64()),
                 pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                names=["doc_id", "source", "part", "before", "n", "ids"])

    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, source string, part int, before bigint, n bigint, ids binary"
    path = work_dir(docs.sparkSession, "tokens")
    rows.mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def pack(docs: DataFrame, vocabulary: str, targets: Mapping[str, float] | None = None, end_id: int = 0,
         sequence_tokens: int = SEQUENCE_TOKENS, window_sequences: int = WINDOW_SEQUENCES,
         max_queues: int = MAX_QUEUES, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source") -> DataFrame:
    """Packs all documents; one row for each piece of a document that lies in one sequence.

    Columns: doc_id, start (its document's ids before it), length, doc_tokens,
    sequence_id, offset (in the sequence), source and ids (little-endian unsigned
    32-bit integers). ``end_id`` follows each document.

    ``targets`` gives sources their share of the tokens on any scale. By default
    sources are mixed as they are in the corpus; a source that ``targets`` leaves
    out keeps its natural weight of 1 a token relative to the largest target.
    Null and empty texts are packed as their ``end_id`` alone, and a null source
    as the source ''. Repeated rows are packed as often as they stand in
    ``docs``. An empty table gives no rows.
    """
    tokens = token_table(docs, vocabulary, end_id, id_col, text_col, source_col)
    sums = tokens.groupBy("part", "source").agg(F.sum("n").alias("n"))
    totals = sums.groupBy("source").agg(F.sum("n").alias("n"))
    # Every source with a target has a queue of its own, however small it is.
    ranked = totals.orderBy(F.desc(F.col("source").isin(list(targets or ()))), F.desc("n"), "source")
    largest = ranked.limit(max(max_queues, len(targets or ()))).collect()  # at most so many rows
    everything = totals.agg(F.sum("n")).first()[0] or 0
    sizes = np.array([*(row.n for row in largest), everything - sum(row.n for row in largest)], np.int64)
    names = [row.source for row in largest]
    weights = sizes.astype(float)
    if targets:
        scale = everything / (sum(targets.values()) or 1)
        weights[:-1] = [targets[s] * scale if targets.get(s) else w for s, w in zip(names, weights)]
    schedule = Schedule(sizes, np.maximum(weights, 1e-9), sequence_tokens * window_sequences)

    spark = docs.sparkSession
    queues = spark.createDataFrame([(s, i) for i, s in enumerate(names)], "source string, queue int")
    earlier = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part and source; the queue table has one for each queue. Once it is written, Spark knows its
    # size before it plans the join: a table within its broadcast limit goes to the tokens, and they aren't shuffled.
    bases = written(
        sums.join(F.broadcast(queues), "source", "left")
        .withColumn("queue", F.coalesce("queue", F.lit(len(names))))
        .withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .drop("n"),
        "places",
    )
    rows = tokens.join(bases, ["part", "source"]).select(
        "doc_id", "ids", "source", "queue", (F.col("base") + F.col("before")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in groups_of_texts(batches):
            pieces = []
            places = zip(texts, batch.column("queue").to_pylist(), batch.column("first").to_pylist())
            for row, (ids, queue, first) in enumerate(places):
                size, start = len(ids) // 4, 0
                for position, length in schedule.runs(queue, first, first + size):
                    while length:
                        sequence, offset = divmod(position, sequence_tokens)
                        taken = min(length, sequence_tokens - offset)
                        pieces.append((row, start, taken, size, sequence, offset, ids[4 * start:4 * (start + taken)]))
                        position, length, start = position + taken, length - taken, start + taken
            row, start, taken, size, sequence, offset, ids = zip(*pieces)
            longs = [pa.array(x, pa.int64()) for x in (start, taken, size, sequence, offset)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), *longs, batch.column("source").take(pa.array(row)),
                 pa.array(ids, pa.binary())], names=names_out)

    names_out = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "source", "ids"]
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, start bigint, length bigint, doc_tokens bigint, "
                                "sequence_id bigint, offset bigint, source string, ids binary")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens, with a checksum in place of each piece's ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), read_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")
