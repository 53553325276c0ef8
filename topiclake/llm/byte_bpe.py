"""Byte-level BPE: texts to token ids and back, with a public tokenizer's ranks.

The ranks file lists byte strings in merge order. Byte-level BPE works on
characters, so every byte is first mapped to a printable character of its own;
decoding reverses that table. Encoding runs in the ``tokenizers`` library, a
batch of whole texts at a time. Nothing is shuffled.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.llm.support import read_table, slices

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PIECES = 500_000
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def byte_characters() -> list[str]:
    """A printable character for each byte: its own where it has one, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.tokens = {rank: token for token, rank in ranks.items()}
        letters = byte_characters()

        def named(token: bytes) -> str:
            return "".join(letters[b] for b in token)

        # Any two tokens that join to a token may merge, at the joined token's rank.
        merges = [(named(token[:cut]), named(token[cut:]))
                  for token in sorted(ranks, key=ranks.get) for cut in range(1, len(token))
                  if token[:cut] in ranks and token[cut:] in ranks]
        self.tokenizer = Tokenizer(models.BPE({named(t): r for t, r in ranks.items()}, merges, ignore_merges=True))
        # Its built-in pattern equals PATTERN.
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as little-endian 32-bit integers.

        Pieces of the split pattern repeat, so each is encoded once.
        """
        split = [self.split(text) for text in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        new = [piece for piece in set(chain.from_iterable(split)) if piece not in self.known]
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((piece, pack(f"<{len(e.ids)}i", *e.ids)) for piece, e in zip(new, encoded))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<i4") for pieces in split]

    def encode_with_offsets(self, texts: list[str]) -> list[tuple[list[int], list[tuple[int, int]]]]:
        """Ids, and for each the span of characters it covers.

        Tokens that share a character because it was split both cover it.
        """
        return [(e.ids, e.offsets) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def decode_pieces(self, ids: list[int]) -> list[str]:
        """The text each token completes: a split character appears with its last token."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        pieces = [decoder.decode(self.tokens[i]) for i in ids]
        if pieces:
            pieces[-1] += decoder.decode(b"", final=True)
        return pieces


@lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    """The tokenizer of a ranks file, built once per process."""
    return ByteBpe(read_ranks(path))


def _map(ranks_path: str, row: Callable[[ByteBpe, list[str]], list[pa.Array]], names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        bpe = load(ranks_path)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                texts = [t or "" for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *row(bpe, texts)], ["doc_id", *names])
    return run


def _encoded(bpe: ByteBpe, texts: list[str]) -> list[pa.Array]:
    ids, starts, ends = [], [], []
    for tokens, spans in bpe.encode_with_offsets(texts):
        ids.append(tokens)
        starts.append([s for s, _ in spans])
        ends.append([e for _, e in spans])
    return [pa.array(x, pa.list_(pa.int32())) for x in (ids, starts, ends)]


def _plain_ids(bpe: ByteBpe, texts: list[str]) -> list[pa.Array]:
    return [pa.array(bpe.encode(texts), pa.list_(pa.int32()))]


def encode_texts(docs: DataFrame, ranks_path: str, offsets: bool = True) -> DataFrame:
    """Token ids of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``ids`` and, with ``offsets``, each token's character
    span ``starts`` and ``ends``. Null texts count as empty and have no tokens; invalid UTF-8 is
    replaced by U+FFFD first. ``ranks_path`` must be readable on every executor.
    """
    if not offsets:
        return _texts(docs).mapInArrow(_map(ranks_path, _plain_ids, ["ids"]), "doc_id long, ids array<int>")
    return _texts(docs).mapInArrow(_map(ranks_path, _encoded, ["ids", "starts", "ends"]),
                                   "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode_texts(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Texts of ``encoded`` (``doc_id``, ``ids``); null ids give null, no ids an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [None if ids is None else "".join(bpe.decode_pieces(ids))
                         for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())],
                                                 ["doc_id", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def _digests(bpe: ByteBpe, texts: list[str]) -> list[pa.Array]:
    encoded = bpe.encode(texts)
    return [pa.array([len(ids) for ids in encoded], pa.int64()),
            pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded]),
            pa.array([hashlib.sha256(bpe.decode_bytes(ids)).hexdigest() for ids in encoded])]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.make_valid_utf8("text").alias("text"))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text, keeping token counts and digests of ids and bytes.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    32-bit integers) and ``decoded_sha256`` (of the decoded bytes). Null texts
    count as empty.
    """
    return _texts(docs).mapInArrow(
        _map(ranks_path, _digests, ["n_tokens", "ids_sha256", "decoded_sha256"]),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_ranks() -> str:
    """The multilingual ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and round-trip digests of the ``documents`` table."""
    return token_digests(read_table(spark, tables_dir, "documents"), default_ranks())
