"""How far the sources of each language differ in the words they use.

The vocabulary of a language is every term that enough of its documents hold.
Its terms, in order, become a minimal acyclic transducer: an automaton that
shares common beginnings and endings and whose arcs add up to the position of a
term in the order. All texts then stream through it again and are counted by
these positions, which stand for the terms from there on: in shuffles, in sums,
and in the order of terms with the same value.

Shares are compared as whole numbers in units of 1 / SHARE, so results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.texts import groups_of_texts
from quarry.operators.positions import with_global_position
from quarry.session import read_table, reliable_checkpoint

#: ASCII letters in lower case and bytes of other scripts make up terms; all else parts them.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
#: A transducer holds at most so many terms; a larger vocabulary is cut into runs, each with a pass of its own.
RUN_TERMS = 250_000
#: A task holds at most so many different terms, or counts, before it passes them on.
HELD = 500_000
#: Cells of the matrix (sources by terms) that one task compares.
MATRIX_CELLS = 250_000
SHARE = 1_000_000_000
SMOOTHING = 5

_END, _DEAD, _FOUND = 32, 0, 1


class Transducer:
    """Gives the position of each known term in the order of all of them.

    ``arcs`` has a row (state, byte, next state, terms passed over) for each arc;
    the last state is the start. A term ends with the byte that parts terms.
    """

    def __init__(self, arcs: np.ndarray):
        used = np.unique(arcs[:, 1])
        column = np.full(256, len(used), np.int64)  # the last column leads nowhere
        column[used] = np.arange(len(used))
        self.columns = column[np.frombuffer(TERM_BYTES, np.uint8)]
        self.width, self.start = len(used) + 1, int(arcs[:, 0].max(initial=_FOUND))
        self.next = np.zeros((self.start + 1) * self.width, np.int32)
        self.passed = np.zeros_like(self.next)
        cells = arcs[:, 0] * self.width + column[arcs[:, 1]]
        self.next[cells], self.passed[cells] = arcs[:, 2], arcs[:, 3]

    @staticmethod
    def arcs_of(terms: Iterable[bytes]) -> np.ndarray:
        """The arcs of the minimal automaton of different terms in ascending order, built in one pass."""
        states: dict[tuple, int] = {}
        sizes = {_FOUND: 1}  # how many terms end from a state on
        path: list[list[tuple[int, int]]] = [[]]
        previous = b""

        def close(depth: int) -> None:
            """Ends all states below ``depth``; one with the same arcs as an earlier state becomes that state."""
            while len(path) > depth + 1:
                arcs = tuple(path.pop())
                state = states.setdefault(arcs, len(states) + _FOUND + 1) if arcs else _FOUND
                sizes.setdefault(state, sum(sizes[to] for _, to in arcs))
                path[-1].append((previous[len(path) - 1], state))

        for term in terms:
            term += bytes([_END])
            shared = len(commonprefix([previous, term]))
            close(shared)
            path += [[] for _ in range(len(term) - shared)]
            previous = term
        close(0)
        states[tuple(path[0]), "start"] = len(states) + _FOUND + 1
        rows = []
        for arcs, state in states.items():
            passed = 0
            for byte, to in arcs[0] if arcs[-1] == "start" else arcs:
                rows.append((state, byte, to, passed))
                passed += sizes[to]
        return np.array(rows, np.int64).reshape(-1, 4)

    def positions(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The position of the term at each start, or -1; all terms take a step at a time together."""
        symbols = self.columns[text]
        found = np.full(len(starts), -1, np.int64)
        who, at = np.arange(len(starts)), starts
        state, passed = np.full(len(starts), self.start, np.int64), np.zeros(len(starts), np.int64)
        while len(who):
            cells = state * self.width + symbols[at]
            state, passed = self.next[cells], passed + self.passed[cells]
            ended = state == _FOUND
            found[who[ended]] = passed[ended]
            on = state > _FOUND
            who, at, state, passed = who[on], at[on] + 1, state[on].astype(np.int64), passed[on]
        return found


def document_frequencies(docs: DataFrame) -> DataFrame:
    """(lang, term, n): how many documents of a language hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def counted():
            for lang, terms in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array(list(terms), pa.binary()).cast(pa.string()),
                     pa.array(list(terms.values()), pa.int64())], names=["lang", "term", "n"])
            counts.clear()

        for batch, texts in groups_of_texts(batches, text=2):
            for lang, text in zip(batch.column(0).to_pylist(), texts):
                counts[lang].update(set(text.translate(TERM_BYTES).split()))
            if sum(map(len, counts.values())) > HELD:
                yield from counted()
        yield from counted()

    rows = docs.mapInArrow(run, "lang string, term string, n bigint")
    return rows.groupBy("lang", "term").agg(F.sum("n").alias("n"))


def _transducer(run: DataFrame) -> np.ndarray:
    """The arcs for at most RUN_TERMS terms, built in a task."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (t for b in batches for t in b.column(0).cast(pa.binary()).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([Transducer.arcs_of(terms).tobytes()], pa.binary())], names=["arcs"])

    ordered = run.repartition(1).sortWithinPartitions("term").select("term")
    return np.frombuffer(ordered.mapInArrow(build, "arcs binary").first()["arcs"], np.int64).reshape(-1, 4)


def _recount(docs: DataFrame, arcs: np.ndarray, first: int) -> DataFrame:
    """(lang, source, position, n): occurrences of the terms of one transducer, whose first position is ``first``."""
    shared = docs.sparkSession.sparkContext.broadcast(arcs)  # bounded by RUN_TERMS
    is_letter = np.frombuffer(TERM_BYTES, np.uint8) != _END

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, groups, held = Transducer(shared.value), {}, []

        def summed() -> tuple[np.ndarray, np.ndarray]:
            keys, where = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            return keys, np.bincount(where, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)

        def counted():
            keys, counts = summed()
            names = list(groups)
            langs, sources = ([names[g][i] for g in (keys // RUN_TERMS).tolist()] for i in (0, 1))
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(keys % RUN_TERMS + first), pa.array(counts)],
                names=["lang", "source", "position", "n"])

        for batch, texts in groups_of_texts(batches, text=2):
            joined = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
            letters = is_letter[joined]
            starts = np.flatnonzero(letters[1:] & ~letters[:-1]) + 1
            ends = np.cumsum([len(t) + 1 for t in texts])
            per_text = np.diff(np.searchsorted(starts, ends, side="right"), prepend=0)
            names = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            group = np.repeat([groups.setdefault(name, len(groups)) for name in names], per_text)
            positions = transducer.positions(joined, starts)
            known = positions >= 0
            held.append(np.unique(group[known] * RUN_TERMS + positions[known], return_counts=True))
            if sum(len(k) for k, _ in held) > 8 * HELD:
                held[:] = [summed()]
                if len(held[0][0]) > HELD:
                    yield counted()
        if held:
            yield counted()

    return docs.mapInArrow(run, "lang string, source string, position bigint, n bigint")


def _share(n: Column | str, total: str) -> Column:
    """1 + floor(SHARE * (n + SMOOTHING) / total) in exact decimals; null where the total is 0."""
    amount = F.lit(SHARE).cast("decimal(10,0)") * (F.col(n) + SMOOTHING if isinstance(n, str) else n + SMOOTHING).cast("decimal(20,0)")
    return 1 + F.call_function("div", amount, F.nullif(F.col(total), F.lit(0)).cast("decimal(20,0)"))


def _distances(shares: DataFrame, sources: DataFrame, n_terms: int) -> DataFrame:
    """(lang, source, item, value): for two sources of a language, the sum of |p - q| over all its terms.

    ``shares`` has the shares p of terms that occur in a source, ``sources`` that of all others. Terms are cut into
    runs, so that the matrix of sources by terms is bounded; each run gives one partial sum for each pair.
    """
    width = F.greatest(F.lit(1), F.floor(F.lit(MATRIX_CELLS) / F.count(F.lit(1)).over(Window.partitionBy("lang"))))
    spread = sources.select("lang", "source", F.col("absent").alias("p"), width.alias("width"))
    runs = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.lit(max(0, n_terms - 1)) / F.col("width"))))
    absent = spread.select("lang", runs.alias("run"), "source", F.lit(-1).cast("bigint").alias("position"), "p")
    widths = spread.groupBy("lang").agg(F.first("width").alias("width"))
    present = shares.join(widths, "lang").select(
        "lang", F.floor(F.col("position") / F.col("width")).alias("run"), "source", "position", "p")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        names, row = np.unique(np.array(table["source"].to_pylist(), object), return_inverse=True)
        position = table["position"].to_numpy()
        p = table["p"].fill_null(0).to_numpy()
        terms, column = np.unique(position, return_inverse=True)
        matrix = np.zeros((len(names), len(terms)), np.int64)
        matrix[row[position < 0]] = p[position < 0][:, None]
        matrix[row, column] = p
        matrix = matrix[:, 1:]  # the first column is the share of absent terms
        a, b = np.triu_indices(len(names), 1)
        values = [np.abs(matrix[i + 1:] - matrix[i]).sum(axis=1) for i in range(len(names) - 1)]
        return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "a": pa.array(names[a], pa.string()),
                         "b": pa.array(names[b], pa.string()), "value": pa.array(np.concatenate([np.zeros(0, np.int64), *values]))})

    found = present.unionByName(absent).groupBy("lang", "run").applyInArrow(compare, "lang string, a string, b string, value bigint")
    pairs = found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    return pairs.select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                                  F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("s"),
                        "value").select("lang", "s.source", "s.item", "value")


def audit_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                  min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` has every other source of the language as item, with the sum
    of the differences between the shares of all terms as value. Part ``term``
    has the ``top_terms`` terms whose share in the source exceeds that in the
    whole language the most. A language keeps the terms that ``min_docs`` of its
    documents hold; a share is 1 + floor(SHARE * (n + 5) / (total + 5 * terms)).
    Ranks go by falling value, then by item.

    Nulls count as empty: such a language or source is a group like others.
    Repeated rows count each time. A source without terms still has its pairs,
    and a language without terms has pairs with the value 0; an empty table gives
    no rows. Long texts are counted like others, and columns with other names
    are not read.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    kept = reliable_checkpoint(document_frequencies(docs).where(F.col("n") >= min_docs).select("lang", "term"))
    terms = reliable_checkpoint(with_global_position(kept.select("term").distinct(), [F.asc("term")]).select(
        "term", (F.col("position") - 1).alias("position")))
    n_terms = terms.count()

    rows = docs.sparkSession.createDataFrame([], "lang string, source string, position bigint, n bigint")
    for first in range(0, n_terms, RUN_TERMS):
        run = terms.where(F.col("position").between(first, first + RUN_TERMS - 1))
        rows = rows.unionByName(_recount(docs, _transducer(run), first))
    known = kept.join(terms, "term")
    counts = reliable_checkpoint(
        rows.groupBy("lang", "source", "position").agg(F.sum("n").alias("n")).join(known, ["lang", "position"]))

    vocabulary = kept.groupBy("lang").agg((SMOOTHING * F.count(F.lit(1))).alias("smoothing"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    groups = reliable_checkpoint(groups.select(
        "lang", "source", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("smoothing", F.lit(0)).alias("smoothing")))
    sources = groups.withColumn("total", F.col("n") + F.col("smoothing")).select(
        "lang", "source", "total", _share(F.lit(0), "total").alias("absent"))
    shares = counts.join(sources, ["lang", "source"]).select("lang", "source", "position", "term", _share("n", "total").alias("p"))

    whole = groups.groupBy("lang").agg((F.sum("n") + F.first("smoothing")).alias("total"))
    usual = counts.groupBy("lang", "position").agg(F.sum("n").alias("n")).join(whole, "lang").select(
        "lang", "position", _share("n", "total").alias("q"))
    by_term = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "position")
    above = shares.join(usual, ["lang", "position"]).where("p > q").withColumn("value", F.col("p") - F.col("q"))
    own_terms = above.withColumn("rank", F.row_number().over(by_term)).where(F.col("rank") <= top_terms)
    by_item = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _distances(shares, sources, n_terms).withColumn("rank", F.row_number().over(by_item))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(
        own_terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets each source of the documents apart from the others of its language."""
    return audit_sources(read_table(spark, data_dir, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
  FROM documents),
w AS (
  SELECT id, lang, source, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM d),
k AS (SELECT lang, term FROM w GROUP BY ALL HAVING count(DISTINCT id) >= 30),
v AS (SELECT lang, count(*) AS v FROM k GROUP BY lang),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (
  SELECT g.lang, g.source, k.term, count(w.term) AS n
  FROM g JOIN k USING (lang) LEFT JOIN w ON w.lang = g.lang AND w.source = g.source AND w.term = k.term GROUP BY ALL),
p AS (
  SELECT lang, source, term, n,
         1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER (PARTITION BY lang, source) + 5 * v.v) AS p,
         1 + (1000000000::HUGEINT * (sum(n) OVER (PARTITION BY lang, term) + 5)) // (sum(n) OVER (PARTITION BY lang) + 5 * v.v) AS q
  FROM c JOIN v USING (lang)),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN p x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN p y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term GROUP BY ALL),
found AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs
  UNION ALL SELECT lang, source, 'term', term, p - q FROM p WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE part = 'pair' OR rank <= 50
"""
