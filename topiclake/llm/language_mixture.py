"""Language identification that allows texts in several languages.

A text is a mixture: each of its words was drawn from one language, with unknown
proportions. A word's likelihood in a language follows from its letter n-grams.
Expectation-maximisation finds the proportions, and languages enter a text's
set one at a time, for as long as each raises the likelihood by more than a
penalty that grows with the logarithm of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.llm.support import flat_bytes, read_table, slices
from topiclake.llm.wordhash import NOT_ALPHANUMERIC, mix, word_hashes, word_spans

FEATURES = 1 << 16
LENGTHS = (1, 2, 3, 4)
SMOOTHING = 0.5
PENALTY = 3.0
STEPS = 12

# Digits tell no languages apart, so words end at them too.
_SEPARATORS = NOT_ALPHANUMERIC.copy()
_SEPARATORS[48:58] = True


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed byte n-grams of every different word, worked out once however often it occurs.

    Returns the n-grams of all different words, each one's bounds in them, which
    of them each word of the texts is, and the rows' bounds in the latter.
    """
    hashes, rows = word_hashes(data, bounds, _SEPARATORS)
    starts, ends, _ = word_spans(data, bounds, _SEPARATORS)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    starts, lengths = starts[first], ends[first] - starts[first] + 2
    offsets = np.cumsum(lengths) - lengths
    size = int(lengths.sum())
    # Words side by side, each between two blanks.
    letters = np.zeros(size + LENGTHS[-1], np.uint64)
    place = np.arange(size) - np.repeat(offsets, lengths)
    inner = (place > 0) & (place < np.repeat(lengths, lengths) - 1)
    letters[:size][inner] = data[(np.repeat(starts - 1, lengths) + place)[inner]]
    left = np.repeat(lengths, lengths) - place
    grams = np.full((size, len(LENGTHS)), FEATURES, np.int64)
    key = np.zeros(size, np.uint64)
    for k, n in enumerate(LENGTHS):
        key = key * np.uint64(256) + letters[n - 1: n - 1 + size]
        fits = left >= n if n > 1 else inner
        grams[fits, k] = (mix(key[fits] + np.uint64(n << 40)) >> np.uint64(48)).astype(np.int64)
    return grams, offsets, which, rows


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            languages = part.column("lang").dictionary_encode()
            grams, offsets, which, rows = _ngrams(*flat_bytes(part.column("text")))
            if not len(offsets):
                continue
            spoken = np.repeat(languages.indices.to_numpy(), np.diff(rows))
            lengths = np.diff(np.append(offsets, len(grams)))
            for code, language in enumerate(languages.dictionary.to_pylist()):
                uses = np.repeat(np.bincount(which[spoken == code], minlength=len(offsets)), lengths * len(LENGTHS))
                counts = np.bincount(grams.ravel(), uses, FEATURES + 1)[:FEATURES].astype(np.int64)
                found = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(counts[found])],
                    ["lang", "feature", "n"])


@dataclass
class LanguageModel:
    """``weights`` holds the log-likelihood of each n-gram (rows) in each language (columns)."""

    languages: list[str]
    weights: np.ndarray


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Count the letter n-grams of every text per language.

    ``docs`` has ``text`` and ``lang``; rows where either is null are left out.
    What reaches Spark's driver is one number per language and hashed n-gram,
    ``FEATURES`` per language at most, however many texts there are.
    """
    counts = (docs.where("text is not null and lang is not null")
              .select(F.make_valid_utf8(F.lower("text")).alias("text"), "lang")
              .mapInArrow(_count, "lang string, feature long, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
    names = counts.column("lang").to_pylist()
    languages = sorted(set(names))
    place = {language: i for i, language in enumerate(languages)}
    table = np.full((FEATURES, len(languages)), SMOOTHING)
    table[counts.column("feature").to_numpy(), [place[name] for name in names]] += counts.column("n").to_numpy()
    weights = np.log(table / table.sum(axis=0)) if languages else table
    # The last row stands for n-grams cut off at a word's end.
    return LanguageModel(languages, np.vstack([weights, np.zeros(len(languages))]).astype(np.float32))


def mixture(words: np.ndarray) -> np.ndarray:
    """Proportions of languages in a text, from its words' log-likelihoods (words x languages)."""
    count, languages = words.shape
    top = words.max(axis=1)
    share = np.zeros(languages)
    chosen = [int(words.sum(axis=0).argmax())]
    share[chosen] = 1.0
    reached = float(words[:, chosen[0]].sum())
    penalty = PENALTY * np.log(count + 1)
    likelihood = np.exp(np.maximum(words - top[:, None], -50.0))
    # No set of languages beats every word's best one.
    while len(chosen) < languages and float(top.sum()) - reached > penalty:
        current = likelihood @ share
        gains = np.log1p((likelihood / current[:, None]) * 0.25 - 0.25).sum(axis=0)
        gains[chosen] = -np.inf
        trial = [*chosen, int(gains.argmax())]
        parts = np.full(len(trial), 1.0 / len(trial))
        inner = likelihood[:, trial]
        for _ in range(STEPS):
            parts = (inner * parts / (inner @ parts)[:, None]).mean(axis=0)
        value = float((np.log(inner @ parts) + top).sum())
        if value - reached <= penalty:
            break
        chosen, reached = trial, value
        share[:] = 0.0
        share[chosen] = parts
    return share


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = model.value.languages, model.value.weights
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                letters = pc.match_substring_regex(pc.fill_null(part.column("text"), ""), r"\p{L}").to_pylist()
                grams, offsets, which, rows = _ngrams(*flat_bytes(part.column("text")))
                sums = np.zeros((len(grams), len(languages)), np.float32)
                for k in range(grams.shape[1]):
                    sums += weights[grams[:, k]]
                words, fits = sums, np.zeros(0, bool)
                if len(offsets) and len(languages):
                    words = np.add.reduceat(sums, offsets).astype(np.float64)
                    # Likelier in some language than n-grams drawn at random.
                    fits = (words.max(axis=1) > -np.log(FEATURES) * np.add.reduceat((grams < FEATURES).sum(axis=1), offsets))[which]
                    words = words[which]
                best, score, shares, fitting = [], [], [], []
                for has_letters, a, b in zip(letters, rows[:-1], rows[1:]):
                    known = has_letters and a < b and len(languages) > 0
                    found = mixture(words[a:b]) if known else np.zeros(len(languages))
                    best.append(languages[int(found.argmax())] if known else "und")
                    score.append(float(found.max()) if known else 0.0)
                    fitting.append(float(fits[a:b].mean()) if known else 0.0)
                    shares.append([(languages[i], float(found[i])) for i in np.flatnonzero(found)])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(best, pa.string()), pa.array(score, pa.float64()),
                    pa.array(shares, pa.map_(pa.string(), pa.float64())), pa.array(fitting, pa.float64())],
                    ["doc_id", "lang_pred", "score", "proportions", "fit"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The languages of every text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred`` (the language with the largest proportion;
    among equals the first by name), ``score`` (that proportion), ``proportions``
    (all languages found) and ``fit``, the share of words that fit any known
    language. Texts that are null or have no letter get ``und``, score and fit 0
    and no proportions.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.make_valid_utf8(F.lower("text")).alias("text"))
            .mapInArrow(_predict(shared), "doc_id long, lang_pred string, score double, proportions map<string,double>, fit double"))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models must not learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the ``documents`` table, learnt from three quarters of its labels."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out(4, 2)))
    return identify_languages(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "proportions")
