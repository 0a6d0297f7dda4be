"""Repetition inside a document, from a suffix array over its words.

Suffixes that begin with the same words stand next to each other in a suffix
array, and the longest common prefix of two neighbours is a substring that
repeats. Only suffixes whose first ``min_words`` words stand twice in their
document can take part, so only those are sorted. A document is repetitive if
the union of its repeated substrings covers too much of it, or if one alone does.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.repeated_passages import Fingerprints
from quarry.llm.texts import WordHashes, ids_and_texts, map_texts, mixed, word_ngrams
from quarry.session import read_table

#: A repeated substring counts from this many words on.
MIN_WORDS = 8
#: Largest part of the words that all repeated substrings may cover: the usual limit for repeated 8-grams.
MAX_COVERED = 0.12
#: Largest part for the longest alone. It stands twice at least, so a limit above half of MAX_COVERED would hardly matter.
MAX_LONGEST = 0.05


def repeated(keys: np.ndarray) -> np.ndarray:
    """True for each value that stands in ``keys`` more than once."""
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    found = np.zeros(len(keys), bool)
    found[order[same]] = found[order[same + 1]] = True
    return found


def covered(at: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """True for each of ``size`` places that a span covers; spans begin at ``at``."""
    change = np.bincount(at, minlength=size + 1)[:size + 1] - np.bincount(at + lengths, minlength=size + 1)[:size + 1]
    return np.cumsum(change[:size]) > 0


def in_one_text(starts: np.ndarray, n: int) -> np.ndarray:
    """The places from which ``n`` words follow in the same text; text i holds the words from starts[i] on."""
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(starts[-1])
    return np.flatnonzero(left >= n)


def longest_repeats(words: np.ndarray, starts: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(places, lengths): suffixes in the order of the suffix array, and how much each repeats of a neighbour.

    Only suffixes whose first ``min_words`` words their text holds elsewhere are
    given. They are ranked by their first 1, 2, 4, ... times ``min_words`` words
    until all ranks differ; those ranks also give the common prefixes, as whole
    multiples of ``min_words``. Every place inside a repeat has a suffix of its
    own here, so the spans together cover repeats to the word.
    """
    size, text = len(words), np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    at = in_one_text(starts, min_words)
    keys = mixed(word_ngrams(words, min_words)[at] + text[at]) if len(at) else words[:0]
    twice = repeated(keys)
    at, keys = at[twice], keys[twice]
    if not len(at):
        return at, at
    rank = np.arange(size + 1) + len(at)  # all other suffixes match none
    rank[at] = np.unique(keys, return_inverse=True)[1]
    steps = [rank]
    while len(np.unique(rank[at])) < len(at):
        after = rank[np.minimum(at + min_words * 2**(len(steps) - 1), size)]
        rank = rank.copy()
        rank[at] = np.unique(steps[-1][at] * (size + len(at) + 1) + after, return_inverse=True)[1]
        steps.append(rank)
    order = at[np.argsort(rank[at])]
    common = np.zeros(len(order) - 1, np.int64)
    for i in reversed(range(len(steps))):
        left, right = (np.minimum(x + common, size) for x in (order[:-1], order[1:]))
        common += min_words * 2**i * (steps[i][left] == steps[i][right])
    return order, np.maximum(np.append(0, common), np.append(common, 0))


def longest_in_texts(words: np.ndarray, starts: np.ndarray, places: np.ndarray, lengths: np.ndarray,
                     min_words: int = MIN_WORDS) -> np.ndarray:
    """The words of each text's longest repeat, from what :func:`longest_repeats` gives.

    Those lengths are whole multiples of ``min_words``; up to ``min_words`` - 1 words more are tried one by one.
    """
    text = np.searchsorted(starts, places, side="right") - 1
    longest = np.zeros(len(starts) - 1, np.int64)
    np.maximum.at(longest, text, lengths)
    at = places[lengths == longest[text]]
    prints = Fingerprints(words)
    for _ in range(min_words - 1):
        text = np.searchsorted(starts, at, side="right") - 1
        stop = at + longest[text] + 1
        at, text, stop = (x[stop <= starts[text + 1]] for x in (at, text, stop))
        more = repeated(mixed(prints.of(at, stop) + text.astype(np.uint64)))
        at = at[more]
        longest[np.unique(text[more])] += 1
    return longest


def measure(texts: Sequence[bytes], hashes: WordHashes) -> list[np.ndarray]:
    """The columns of :func:`repetition_statistics` for a group of texts."""
    split = [t.split() for t in texts]
    words, starts = hashes.of(split)
    size, counts = len(words), np.diff(starts)
    spaces = bytes(range(9, 14)) + b" "
    chars = [len(t.translate(None, spaces).decode()) for t in texts]
    symbols = [len(t) - len(t.translate(None, b"#*$%&|<>")) for t in texts]
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    text = np.repeat(np.arange(len(texts)), counts)

    def per_text(marked: np.ndarray) -> np.ndarray:
        return np.bincount(text[marked], minlength=len(texts))

    windows = in_one_text(starts, 3)
    keys = mixed(word_ngrams(words, 3)[windows] + text[windows].astype(np.uint64)) if len(windows) else words[:0]
    in_repeats = covered(windows[repeated(keys)], 3, size)
    places, lengths = longest_repeats(words, starts)
    longest = longest_in_texts(words, starts, places, lengths)
    return [counts, np.array(chars), np.array(symbols), np.array([len(x) - len(set(x)) for x in lines]),
            per_text(in_repeats), per_text(covered(places, lengths, size)), longest]


def repetition_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts for each whole text, all bigint.

    n_words; word_chars (code points in words); n_symbols (of ``#*$%&|<>``);
    n_dup_lines (lines with a word that equal an earlier line); n_repeat_words
    (words in 3-word windows that the text holds twice or more);
    n_covered_words (words in repeated substrings of MIN_WORDS words or more);
    longest_repeat (words of the longest such substring). Words are parted by ASCII white space. Null and empty texts have
    zeros; repeated rows and ids stay; other columns are not read.
    """
    def compute():
        hashes = WordHashes()
        return lambda texts: measure(texts, hashes)

    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat")
    return map_texts(ids_and_texts(docs, id_col, text_col), compute, ", ".join(f"{c} bigint" for c in columns))


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics of every document with the verdicts ``base_failed`` and ``kept``.

    The base rule wants 50 words or more, and no more than half of them in
    repeated 3-word windows. Kept documents also stay within MAX_COVERED and
    MAX_LONGEST, which are far stricter, since long repeats are copied text.
    """
    found = repetition_statistics(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fine = (F.col("n_covered_words") <= MAX_COVERED * F.col("n_words")) & (
        F.col("longest_repeat") <= MAX_LONGEST * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & fine).alias("kept"), "n_covered_words", "longest_repeat")
