"""How the tokens of two tokenizers correspond, within texts and over a corpus.

Both tokenizers cut the same bytes, so their tokens meet wherever both end at
one offset. Between two such offsets lies a group, the smallest stretch that
both write in whole tokens; two tokens are linked where their bytes overlap.

Groups and links come from merging the two sorted lists of token ends. The merge
path is cut at equal distances: a binary search along each diagonal finds how
many ends of either list lie before the cut, so every piece merges the same
number of ends, whether they belong to one long text or to many short words.
Pieces yield overlaps on their own; groups that cross a cut are put together after.

Neither tokenizer joins a word to a single space after it. Texts are therefore
aligned word by word, and words met before are not aligned again.

Corpus-wide, each pair of token ids counts the documents that hold it linked.
Frequent pairs, of which there can only be a bounded number, are looked up within
tasks; the others, each rare, are joined.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.llm.byte_bpe import byte_characters
from topiclake.llm.support import read_table, slices, written

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
PIECE_ENDS = 1 << 16
KNOWN_WORDS, LONG_WORD = 200_000, 64
FREQUENT_PAIRS = 200_000
# A text with a leading space, cut before every single space between two characters that are no white space.
WORDS = re.compile(r"\s*+\S++(?:(?! \S)\s++\S++)*+(?:\s+\Z)?|\s+")
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def merge_cuts(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two sorted arrays so that each piece merges ``size`` numbers; of equal numbers, ``a``'s is first."""
    diagonals = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        # With this many of a's numbers before the cut, does the next of them belong before it too?
        before = np.zeros(len(diagonals), bool)
        before[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low, diagonals - low


def overlaps(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the tokens of two tokenizers, from the sorted offsets at which tokens end.

    Returns the numbers of the linked tokens in ``a`` and in ``b``, in text
    order, and the offsets at which groups end. Both arrays end at one offset.
    """
    found = []
    cuts = np.stack(merge_cuts(a, b, size), axis=1)
    for (a0, b0), (a1, b1) in zip(cuts[:-1], cuts[1:]):
        left, right = a[a0:a1], b[b0:b1]
        # At its end, a token overlaps the other side's token that has not ended yet.
        partner_of_left = b0 + np.searchsorted(right, left, "left")
        partner_of_right = a0 + np.searchsorted(left, right, "right")
        place = np.argsort(np.concatenate([left, right]), kind="stable")
        tokens_a = np.concatenate([np.arange(a0, a1), partner_of_right])[place]
        tokens_b = np.concatenate([partner_of_left, np.arange(b0, b1)])[place]
        ends = np.concatenate([left, right])[place]
        found.append((tokens_a, tokens_b, ends))
    tokens_a, tokens_b, ends = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    # Equal ends follow each other, possibly across a cut: the second closes a group and links nothing.
    meets = np.append(False, ends[1:] == ends[:-1]) if len(ends) else np.zeros(0, bool)
    return tokens_a[~meets], tokens_b[~meets], ends[meets]


class Aligner:
    """Two loaded tokenizers and the alignments of words met before."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_path)
        of_letter = {letter: bytes([b]) for b, letter in enumerate(byte_characters())}
        self.bytes_a = {i: b"".join(of_letter.get(c, c.encode()) for c in token)
                        for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.width = len(self.bytes_b)
        self.known: dict[str, tuple | None] = {}

    def align(self, words: list[str]) -> list[tuple | None]:
        """For each word, which starts with a space: token and group counts, linked id pairs, groups as text.

        ``None`` where a tokenizer does not keep the word's bytes. A pair is
        the number ``a * width + b``.
        """
        tokens_a = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        # This tokenizer puts the leading space there itself.
        tokens_b = self.b.encode([word[1:] for word in words], num_threads=1)
        whole = [self._keeps(*x) for x in zip(words, tokens_a, tokens_b)]
        ids_a, ids_b = ([i for ids, ok in zip(tokens, whole) if ok for i in ids] for tokens in (tokens_a, tokens_b))
        ends_a = np.cumsum([len(self.bytes_a[i]) for i in ids_a], dtype=np.int64)
        ends_b = np.cumsum([len(self.bytes_b[i]) for i in ids_b], dtype=np.int64)
        links_a, links_b, groups = overlaps(ends_a, ends_b)
        pairs = np.array(ids_a, np.int64)[links_a] * self.width + np.array(ids_b, np.int64)[links_b]
        after_a, after_b = (np.searchsorted(ends, groups, "right").tolist() for ends in (ends_a, ends_b))
        text_a, text_b = list(map(str, ids_a)), list(map(str, ids_b))
        out, group, link, at_a, at_b = [], 0, 0, 0, 0
        for ok, a, b in zip(whole, tokens_a, tokens_b):
            if not ok:
                out.append(None)
                continue
            stop_a, stop_b, first = at_a + len(a), at_b + len(b), group
            texts = []
            while at_a < stop_a:
                next_a, next_b = after_a[group], after_b[group]
                texts.append(f"{','.join(text_a[at_a:next_a])}|{','.join(text_b[at_b:next_b])}")
                at_a, at_b, group = next_a, next_b, group + 1
            links = len(a) + len(b) - (group - first)
            out.append((len(a), len(b), group - first, links, pairs[link:link + links].tobytes(), ";".join(texts)))
            link += links
        return out

    def _keeps(self, word: str, a: list[int], b: list[int]) -> bool:
        data = word.encode()
        return b"".join([self.bytes_a[i] for i in a]) == data == b"".join([self.bytes_b[i] for i in b])

    def texts(self, texts: list[str | None]) -> list[list[tuple] | None]:
        """The aligned words of each text; ``None`` for texts that are empty or not kept byte by byte."""
        words = [WORDS.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = [word for word in set(chain.from_iterable(words)) if word not in self.known]
        if new:
            self.known.update(zip(new, self.align(new)))
        found = [list(map(self.known.__getitem__, own)) for own in words]
        for word in new:
            if len(word) > LONG_WORD:
                del self.known[word]
        return [own if own and None not in own else None for own in found]


@lru_cache(maxsize=2)
def load(byte_path: str, piece_path: str) -> Aligner:
    """The two tokenizers, loaded once per process."""
    return Aligner(byte_path, piece_path)


def align_texts(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of every whole text of ``docs`` (``doc_id``, ``text``).

    Per row: ``doc_id``; the numbers of tokens ``n_a`` (byte-level BPE file) and
    ``n_b`` (sentence piece file), of groups ``n_groups`` and of links
    ``n_links``; ``groups``, the token ids of each group in order, as in
    ``a1,a2|b1;a3|b2,b3``; and each linked pair of ids once (``pairs``, the
    number ``a * vocabulary size of b + b``) with how often it occurs (``times``).
    A space is put before each text.

    Texts that are null or empty, or that a tokenizer changes, have no tokens.
    Invalid UTF-8 is replaced by U+FFFD first. Other columns are ignored, and
    rows that share a ``doc_id`` each count as a document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = load(byte_path, piece_path)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                rows = []
                for words in aligner.texts(part.column("text").to_pylist()):
                    *counts, links, groups = zip(*words) if words else (*[()] * 4, (), ())
                    pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
                    rows.append((*map(sum, counts), ";".join(groups), pairs, times.astype(np.int32)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.int64()] * 4, pa.string(),
                                                                     pa.list_(pa.int64()), pa.list_(pa.int32())])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns],
                                                 ["doc_id", *_COUNTS, "groups", "pairs", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.make_valid_utf8("text").alias("text")).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>")


def pair_documents(aligned: DataFrame, width: int) -> DataFrame:
    """In how many rows of ``aligned`` each pair of ids is linked.

    Returns ``pair``, ``documents`` and ``best``: whether no pair of the same
    first id is in more documents. ``width`` is the second vocabulary's size.
    """
    counts = written(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count("*").alias("documents")), "pair-counts")
    first = F.expr(f"pair div {width}")
    # One row for each id of the first vocabulary.
    most = counts.groupBy(first.alias("a")).agg(F.max("documents").alias("most"))
    return counts.join(F.broadcast(most), first == F.col("a")).select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _scores(known: tuple[np.ndarray, np.ndarray, np.ndarray]):
    """Per row, the score of its known pairs, and its other pairs."""
    names, documents, best = known

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            ends = np.append(0, np.cumsum(batch.column("pairs").value_lengths().to_numpy()))
            at = np.minimum(np.searchsorted(names, pairs), max(len(names) - 1, 0))
            found = names[at] == pairs if len(names) else np.zeros(len(pairs), bool)
            sums = []
            for value in (best, documents):
                total = np.append(0, np.cumsum(np.where(found, value[at] * times, 0) if len(names) else times * 0))
                sums.append(pa.array(total[ends[1:]] - total[ends[:-1]], pa.int64()))
            rest = np.append(0, np.cumsum(~found))[ends].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *sums, *(pa.ListArray.from_arrays(rest, pa.array(x[~found])) for x in (pairs, times))],
                ["row", "n_best", "count_sum", "pairs", "times"])
    return run


def score_links(aligned: DataFrame, counts: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """How usual each row's links are (``row``, ``n_best``, ``count_sum``).

    ``aligned`` has a unique ``row`` besides ``pairs`` and ``times``, and ``counts``
    is what :func:`pair_documents` gives. ``n_best`` are the links whose pair
    is a best one, ``count_sum`` adds up every link's ``documents``.
    """
    total = counts.agg(F.sum("documents")).first()[0] or 0
    # No more than ``frequent`` pairs can each have this share of the total.
    known = counts.where(F.col("documents") * frequent >= total).toArrow().sort_by("pair")
    known = tuple(known.column(c).to_numpy().astype(np.int64) for c in ("pair", "documents", "best"))
    scored = written(aligned.select("row", "pairs", "times").mapInArrow(
        _scores(known), "row long, n_best long, count_sum long, pairs array<long>, times array<int>"), "scores")
    rare = (scored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
            .join(counts.where(F.col("documents") * frequent < total), "pair")
            .groupBy("row").agg(F.sum(F.col("best").cast("long") * F.col("times")).alias("n_best"),
                                F.sum(F.col("documents") * F.col("times")).alias("count_sum")))
    return (scored.select("row", "n_best", "count_sum").unionByName(rare)
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def document_alignments(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Token alignment of the ``documents`` table: counts, and a digest of each text's groups.

    ``folder`` holds the two public tokenizers; by default the one that ``TOKENIZER_DIR`` names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = written(align_texts(read_table(spark, tables_dir, "documents"), *paths)
                      .withColumn("groups", digest).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = written(pair_documents(aligned, load(*paths).width), "pairs")
    return aligned.join(score_links(aligned, counts), "row").select(
        "doc_id", *_COUNTS, "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
