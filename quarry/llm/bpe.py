"""Byte-level BPE over corpora: shared chunks are encoded once, and their joins repaired.

Texts are cut into chunks after each place where a rolling hash of the last
bytes has a given form, so equal passages give equal chunks wherever they stand.
A chunk that a task has met before, in the same or another document, is looked
up instead of encoded.

Two chunks that are encoded apart may differ from their joined text near the
join. So the ids at the edges of a chunk are not used: the text around a join is
encoded again, and grows on both sides until it ends where the tokenizer splits
in any context, which is where the ids agree with those of the whole text.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.texts import ids_and_texts, map_texts
from quarry.session import read_table

#: Split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No token crosses from a visible character into white space: the first and the last such place of a chunk.
FIRST_SPLIT = re.compile(r"\S(?=[ \n])")
LAST_SPLIT = re.compile(r"(?s:.*)\S(?=[ \n])")
#: The rolling hash covers so many bytes, and one position in CHUNK_BYTES ends a chunk on average.
HASH_BYTES = 32
CHUNK_BYTES = 1024


def read_vocabulary(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names, as JSON text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def byte_symbols() -> dict[str, int]:
    """The byte behind each printable character of a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes and decodes as the tokenizers library does with the given vocabulary.

    Texts go to tiktoken, which makes the same ids from the same merges in a
    quarter of the time; those that hold an added token's name go to tokenizers,
    and so do those with so long a run of white space that tiktoken gives up.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = [token.content for token in added.values()]
        symbols = byte_symbols()
        self.bytes_of = {
            i: token.encode() if i in added else bytes(symbols[c] for c in token)
            for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items()
        }
        ranks = {token: i for i, token in self.bytes_of.items() if i not in added}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if not any(token in text for token in self.added):
            try:
                return self.fast.encode_to_numpy(text).astype("<u4") if text else np.zeros(0, "<u4")
            except ValueError:  # its pattern ran out of stack
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def chunk_ends(text: bytes, hash_bytes: int = HASH_BYTES, chunk_bytes: int = CHUNK_BYTES) -> list[int]:
    """Where the chunks of a text end: before a character, where the hash of the bytes before it is a multiple."""
    if len(text) <= hash_bytes:
        return [len(text)]
    codes = np.frombuffer(text, np.uint8)
    rolled, width, factor = codes.astype(np.uint32) * np.uint32(2654435761) + np.uint32(97), 1, 0x01000193
    while width < hash_bytes:  # the hash of twice as many bytes, from two neighbours
        rolled = rolled[:-width] * np.uint32(factor) + rolled[width:]
        factor, width = factor * factor % 2**32, 2 * width
    ends = np.flatnonzero((rolled >> np.uint32(8)) % np.uint32(chunk_bytes) == 0) + width
    ends = ends[ends < len(text)]
    return [*ends[(codes[ends] & 0xC0) != 0x80].tolist(), len(text)]


class ChunkEncoder:
    """Encodes texts by chunks and remembers those it has met, up to ``limit`` of them."""

    def __init__(self, bpe: ByteBpe, limit: int = 50_000, **chunking: int):
        self.bpe, self.limit, self.chunking = bpe, limit, chunking
        self.known: dict[bytes, tuple[str, np.ndarray, str] | None] = {}

    def parts(self, chunk: bytes) -> tuple[str, np.ndarray, str] | None:
        """The text before the first sure split, the ids up to the last one and the text after it."""
        if chunk not in self.known:
            if len(self.known) >= self.limit:
                self.known.clear()
            text = chunk.decode()
            first, last = FIRST_SPLIT.search(text), LAST_SPLIT.match(text)
            self.known[chunk] = first and (
                text[:first.end()], self.bpe.encode(text[first.end():last.end()]), text[last.end():]
            )
        return self.known[chunk]

    def encode(self, text: bytes) -> np.ndarray:
        ids, join, start = [], [], 0
        for end in chunk_ends(text, **self.chunking):
            parts = self.parts(text[start:end])
            if parts:
                before, inner, after = parts
                ids += [self.bpe.encode("".join([*join, before])), inner]
                join = [after]
            else:
                join.append(text[start:end].decode())
            start = end
        return np.concatenate([*ids, self.bpe.encode("".join(join))])


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 id_bytes: int = 4) -> DataFrame:
    """(doc_id, ids): the token ids of each whole text as little-endian unsigned integers of ``id_bytes`` bytes.

    ``vocabulary`` is the JSON text of a byte-level vocabulary; two bytes hold the
    ids of one with up to 65,536 tokens. Null and empty texts give no ids;
    repeated rows and ids stay. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a few MB, whatever the corpus

    def compute():
        encoder = ChunkEncoder(ByteBpe(shared.value))
        if max(encoder.bpe.bytes_of) >= 256**id_bytes:
            raise ValueError(f"the vocabulary has ids of more than {id_bytes} bytes")
        return lambda texts: [pa.array([encoder.encode(t).astype(f"<u{id_bytes}").tobytes() for t in texts], pa.binary())]

    return map_texts(ids_and_texts(docs, id_col, text_col), compute, "ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids, text): the text behind the ids of :func:`encode_texts`, added tokens included."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def compute():
        bpe = ByteBpe(shared.value)
        return lambda rows: [pa.array(rows, pa.binary()), pa.array([bpe.decode(np.frombuffer(r, "<u4")) for r in rows])]

    return map_texts(encoded.select("doc_id", "ids"), compute, "ids binary, text string")


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): encodes every document and decodes it again."""
    vocabulary = read_vocabulary()
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )
