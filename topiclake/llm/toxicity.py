"""Toxicity scores from a learnt lexicon that also catches misspelt terms.

The lexicon is learnt from labelled documents: words, and word stems whose
endings vary, that are frequent in toxic documents and all but absent from the
others. All of them also match with one letter wrong, missing or added, unless
clean documents use that form as a word or beginning of their own: the lexicon's
trie is intersected with Levenshtein automata, and the result is one
deterministic automaton that runs over all words of a batch at once.

A matched term counts less where it is quoted, or where the words around it speak
about it as a word. What a term says depends on whether a document uses it once or
more often, as chance brings single uses of some stems into clean documents. Terms
then add up as independent evidence to the probability that the document is toxic.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.llm.language_mixture import held_out
from topiclake.llm.support import read_table, sampled, slices, written

MIN_PREFIX, MAX_PREFIX = 4, 16
MIN_USES = 4
# A term must be this much likelier in toxic documents, by more than chance
# explains among all the prefixes tried.
MIN_RATIO = 30.0
MIN_EVIDENCE = 16.0
SAME_SHARE = 0.98
FUZZY_WEIGHT = 0.6
QUOTED_WEIGHT = 0.25
NEAR_WORDS, NEAR_LETTERS = 6, 120
END = "$"

# Quotation marks that can open, each with those that close it.
_CLOSING = {'"': '"', "“": "”", "”": "”", "„": "“”", "«": "»", "»": "«", "‘": "’", "‚": "‘’"}
_MARK = re.compile("[" + "".join({*_CLOSING, "’"}) + "]")
# Words that speak about a word (English, German, French, Spanish), and words that address somebody.
_ABOUT_WORDS = set("""word words term terms insult insults slur slurs expression phrase definition meaning means
wort wörter begriff ausdruck beleidigung schimpfwort bedeutet bedeutung
mot mots terme insulte injure signifie signification
palabra palabras término insulto expresión significa significado""".split())
_ADDRESS = set("you your u ur du dich dir dein deine ihr euch tu toi te ton ta vous votre tú eres tus usted ustedes".split())
_SENTENCE_END = re.compile(r"[.!?\n]")
_WORD = re.compile(r"[^\W_]+")
_IS_WORD = np.array([chr(c).isalnum() for c in range(1 << 16)] + [True])


@dataclass
class Lexicon:
    """Terms with their evidence; a term ending in ``END`` is a whole word, any other a stem.

    ``weights`` are for a single use in a document, ``repeated`` for several. ``ordinary``
    are words and beginnings of words one edit from a term that are no misspellings of it.
    """

    terms: list[str]
    weights: list[float]
    prior: float
    ordinary: list[str] = field(default_factory=list)
    repeated: list[float] = field(default_factory=list)

    def weight(self, term: int, uses: int) -> float:
        return self.repeated[term] if uses > 1 and self.repeated else self.weights[term]


def _ratio(a: int, b: int, toxic: int, clean: int) -> float:
    """How much likelier a form with ``a`` toxic and ``b`` clean uses is in toxic documents."""
    return (a + 0.5) / (toxic + 1) / ((b + 0.5) / (clean + 1))


def _document_weight(a: int, b: int, toxic: int, clean: int, expected: float) -> float:
    """Evidence from ``a`` toxic and ``b`` clean documents; ``expected`` counts like half a clean document."""
    half = 0.5 / clean
    return float(np.log((a / toxic + np.exp(expected) * half) / (b / clean + half)))


def _chosen(rows: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """The shortest telling prefixes, each extended for as long as nearly all its toxic uses agree."""
    telling, uses, children = {}, {}, defaultdict(list)
    for prefix, a, b in rows:
        uses[prefix] = a
        children[prefix[:-1]].append(prefix)
        ratio = _ratio(a, b, toxic, clean)
        share = toxic / (toxic + clean)
        evidence = a * np.log(a / (a + b) / share)
        if b:
            evidence += b * np.log(b / (a + b) / (1 - share))
        if ratio >= MIN_RATIO and evidence >= MIN_EVIDENCE:
            telling[prefix] = float(np.log(ratio))
    out = {}
    for prefix in telling:
        if prefix[:-1] in telling:
            continue
        longest = prefix
        while same := [c for c in children[longest] if uses[c] >= SAME_SHARE * uses[longest] and c in telling]:
            longest = same[0]
        out[longest] = telling[longest]
    return out


def learn_lexicon(labelled: DataFrame, max_rows: int = 20_000) -> Lexicon:
    """Learn toxic terms from ``labelled`` (``doc_id``, ``text``, ``toxic`` 0 or 1).

    At most about ``max_rows`` rows, chosen by a hash of ``doc_id``, take part;
    rows with nulls do not. Only prefixes used at least ``MIN_USES`` times in toxic
    documents, and hardly in others, reach Spark's driver, and forms one edit from
    the chosen terms. Without rows of both labels the lexicon is empty.
    """
    rows = sampled(labelled.where("doc_id is not null and text is not null and toxic in (0, 1)"), "doc_id", max_rows)
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    if not toxic or not clean:
        return Lexicon([], [], 0.0 if toxic == clean else (3.0 if toxic else -3.0))
    # A word counts once per pair of neighbours, so copied passages add nothing.
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    around = F.transform("words", lambda word, i: F.struct(
        F.concat(word, F.lit(END)).alias("word"),
        F.xxhash64(F.get("words", i - 1), F.get("words", i + 1)).alias("neighbours")))
    uses = (rows.select("toxic", words.alias("words")).select("toxic", F.explode(around).alias("use"))
            .select("toxic", "use.word", "use.neighbours").distinct())
    words = written(uses.groupBy("word").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")), "words")
    totals = words.agg(F.sum("a"), F.sum("b")).first()
    prefixes = words.where(F.length("word") >= MIN_PREFIX).select("a", "b", F.explode(F.transform(
        F.sequence(F.lit(MIN_PREFIX), F.least(F.length("word"), F.lit(MAX_PREFIX))),
        lambda n: F.substring("word", 1, n))).alias("prefix"))
    uses_toxic, uses_clean = totals[0] or 0, totals[1] or 0
    found = (prefixes.groupBy("prefix").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
             .where((F.col("a") >= MIN_USES) & (F.col("a") * uses_clean >= MIN_RATIO / 2 * F.col("b") * uses_toxic)))
    chosen = _chosen([tuple(r) for r in found.collect()], uses_toxic, uses_clean)
    terms = sorted(chosen)
    lexicon = Lexicon(terms, [chosen[t] for t in terms], float(np.log(toxic / clean)))
    near = (words.mapInArrow(_near_forms(lexicon), "form string, a long, b long")
            .groupBy("form").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).where("b > 0"))
    lexicon.ordinary = sorted(form for form, a, b in near.collect() if _ratio(a, b, uses_toxic, uses_clean) < MIN_RATIO)
    found = rows.select("toxic", F.make_valid_utf8("text").alias("text")).mapInArrow(
        _uses(lexicon), "term int, repeated boolean, toxic int").groupBy("term", "repeated").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    uses = {(term, repeated): (a, b) for term, repeated, a, b in found.collect()}
    lexicon.weights, lexicon.repeated = (
        [_document_weight(*uses.get((term, repeated), (0, 0)), toxic, clean, weight)
         for term, weight in enumerate(lexicon.weights)] for repeated in (False, True))
    return lexicon


class LexiconAutomaton:
    """All words that are, or for stems begin, within one edit of a lexicon's terms, save its ordinary forms.

    States are sets of (trie node, edits) pairs. They and their transitions are
    worked out when a text first needs them.
    """

    def __init__(self, lexicon: Lexicon):
        # Terms grow from node 0, ordinary forms from node 1.
        self.children: list[dict[str, int]] = [{}, {}]
        self.term = {self._grow(0, term): i for i, term in enumerate(lexicon.terms)}
        self.fuzzy_nodes = {0, *range(2, len(self.children))}
        self.ordinary = {self._grow(1, form) for form in lexicon.ordinary}
        letters = sorted({letter for form in (*lexicon.terms, *lexicon.ordinary) for letter in form} - {END})
        self.letters = [None, *letters]
        self.classes = np.zeros((1 << 16) + 1, np.int64)
        for i, letter in enumerate(letters, 1):
            if ord(letter) < 1 << 16:
                self.classes[ord(letter)] = i
        self.sets: list[frozenset] = [frozenset()]
        self.numbers = {self.sets[0]: 0}
        self.steps = np.zeros((1, len(self.letters)), np.int64)
        self.hits: list[tuple[tuple[int, float] | None, tuple[int, float] | None]] = [(None, None)]
        self.start = self._number(self._closed({(0, 0), (1, 0)}))

    def _grow(self, node: int, form: str) -> int:
        """The node that ``form`` leads to from ``node``, made if need be."""
        for letter in form:
            if letter not in self.children[node]:
                self.children.append({})
                self.children[node][letter] = len(self.children) - 1
            node = self.children[node][letter]
        return node

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """Add the states reached when a term's next letter is missing from the word."""
        for node, edits in list(states):
            if edits == 0 and node in self.fuzzy_nodes:
                states.update((child, 1) for letter, child in self.children[node].items() if letter != END)
        return frozenset((n, e) for n, e in states if e == 0 or (n, 0) not in states)

    def _number(self, states: frozenset) -> int:
        if states not in self.numbers:
            self.numbers[states] = len(self.sets)
            self.sets.append(states)
            self.steps = np.vstack([self.steps, np.full((1, len(self.letters)), -1)])
            over = [(end, edits) for node, edits in states if (end := self.children[node].get(END)) is not None]
            self.hits.append((self._hit(states), self._hit(over)))
        return self.numbers[states]

    def _hit(self, nodes: Iterable[tuple[int, int]]) -> tuple[int, float] | None:
        """The best term among ``nodes``; none is misspelt where the form itself is ordinary."""
        ordinary = any(node in self.ordinary for node, _ in nodes)
        return max(((self.term[node], FUZZY_WEIGHT if edits else 1.0) for node, edits in nodes
                    if node in self.term and not (edits and ordinary)), key=lambda h: (h[1], -h[0]), default=None)

    def _step(self, number: int, letter: str | None) -> int:
        after = set()
        for node, edits in self.sets[number]:
            child = self.children[node].get(letter) if letter else None
            if child is not None:
                after.add((child, edits))
            if edits == 0 and node in self.fuzzy_nodes:
                after.add((node, 1))
                after.update((c, 1) for other, c in self.children[node].items() if other != END)
        return self._number(self._closed(after))

    def run(self, classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
            ) -> list[tuple[int, int, float, int]]:
        """Matches as (index of word, term, weight, letters read), given each letter's class and the words' bounds.

        The letters read are 0 where the whole word matches.
        """
        state = np.full(len(starts), self.start)
        active = np.arange(len(starts))
        found, place = [], 0
        while len(active):
            over = starts[active] + place >= ends[active]
            for number in np.unique(state[over]):
                if self.hits[number][1]:
                    found += [(int(w), *self.hits[number][1], 0) for w in active[over][state[over] == number]]
            active, state = active[~over], state[~over]
            letter = classes[starts[active] + place]
            after = self.steps[state, letter]
            for pair in np.unique(state[after < 0] * len(self.letters) + letter[after < 0]):
                number, at = divmod(int(pair), len(self.letters))
                target = self._step(number, self.letters[at])
                self.steps[number, at] = target
            after = self.steps[state, letter]
            for number in np.unique(after):
                if self.hits[number][0]:
                    found += [(int(w), *self.hits[number][0], place + 1) for w in active[after == number]]
            alive = after > 0
            active, state = active[alive], after[alive]
            place += 1
        return found


def _spelt(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters of lower-case ``texts``, one after another, the words' bounds in them and the texts' ends."""
    letters = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    letters = np.minimum(letters, 1 << 16)
    edges = np.flatnonzero(np.diff(_IS_WORD[letters], prepend=False, append=False))
    return letters, edges[::2], edges[1::2], np.cumsum([len(t) + 1 for t in texts])


def _near_forms(lexicon: Lexicon):
    """Words, and beginnings of words, one edit from a term, with the words' uses."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(lexicon)
        for batch in batches:
            words = batch.column("word").to_pylist()
            letters, starts, ends, sizes = _spelt(words)
            found = [(int(np.searchsorted(sizes, starts[at], side="right")), read)
                     for at, _, weight, read in automaton.run(automaton.classes[letters], starts, ends) if weight < 1]
            rows = pa.array([row for row, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.array([words[row][:read] if read else words[row] for row, read in found], pa.string()),
                batch.column("a").take(rows), batch.column("b").take(rows)], ["form", "a", "b"])
    return run


def quoted_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of the outermost quotations in ``text``, in order.

    A mark closes the last open quotation that it fits, unless it stands before a
    word, as apostrophes and opening marks do. An opening mark repeated at the
    start of a line continues its quotation; elsewhere the earlier one had no end.
    """
    spans: list[tuple[int, int]] = []
    pending: list[int] = []
    for found in _MARK.finditer(text):
        at, mark = found.start(), found.group()
        before, after = text[at - 1: at] if at else " ", text[at + 1: at + 2] or " "
        opens = not before.isalnum() and not after.isspace() and (before.isspace() or before in "([{-–—/>:=" or before in _CLOSING)
        closes = not before.isspace() and not after.isalnum()
        fits = next((k for k in reversed(range(len(pending))) if mark in _CLOSING[text[pending[k]]]), None)
        if fits is not None and (closes or not opens) and not (mark == "’" and after.isalnum()):
            start = pending[fits]
            del pending[fits:]
            while spans and spans[-1][0] > start:
                spans.pop()
            spans.append((start, at))
        elif mark in _CLOSING and (opens or not closes):
            same = next((k for k, p in enumerate(pending) if text[p] == mark), None)
            if same is None:
                pending.append(at)
            elif text[text.rfind("\n", 0, at) + 1: at].strip() or "\n" not in text[:at]:
                pending[same:] = [at]
    return spans


def discussed(text: str, start: int, end: int) -> bool:
    """Whether lower-case ``text`` speaks about the word from ``start`` to ``end`` and addresses nobody with it.

    Up to six words on either side decide, within the sentence.
    """
    before, after = text[max(start - NEAR_LETTERS, 0):start], text[end:end + NEAR_LETTERS]
    near = {*_WORD.findall(_SENTENCE_END.split(before)[-1])[-NEAR_WORDS:],
            *_WORD.findall(_SENTENCE_END.split(after)[0])[:NEAR_WORDS]}
    return not near.isdisjoint(_ABOUT_WORDS) and near.isdisjoint(_ADDRESS)


def _found(automaton: LexiconAutomaton, texts: list[str]) -> list[dict[int, tuple[int, float]]]:
    """Per lower-case text, the terms in it with their number of uses and the weight of the plainest use."""
    letters, starts, ends, sizes = _spelt(texts)
    found: list[dict[int, tuple[int, float]]] = [{} for _ in texts]
    quotations: dict[int, list[tuple[int, int]]] = {}
    # A word can match a stem after different numbers of letters.
    matches: dict[tuple[int, int], float] = {}
    for word, term, weight, _ in automaton.run(automaton.classes[letters], starts, ends):
        matches[word, term] = max(matches.get((word, term), 0.0), weight)
    for (word, term), weight in matches.items():
        row = int(np.searchsorted(sizes, starts[word], side="right"))
        before = int(sizes[row - 1]) if row else 0
        at, end = int(starts[word]) - before, int(ends[word]) - before
        if row not in quotations:
            quotations[row] = quoted_spans(texts[row])
        span = bisect_right(quotations[row], (at, 0)) - 1
        if span >= 0 and at < quotations[row][span][1] or discussed(texts[row], at, end):
            weight *= QUOTED_WEIGHT
        uses, most = found[row].get(term, (0, 0.0))
        found[row][term] = uses + 1, max(most, weight)
    return found


def _uses(lexicon: Lexicon):
    """Terms that labelled texts use, once or repeatedly, other than in quotations."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(lexicon)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                found = _found(automaton, [t.lower() for t in part.column("text").to_pylist()])
                rows = [(term, uses > 1, toxic) for terms, toxic in zip(found, part.column("toxic").to_pylist())
                        for term, (uses, weight) in terms.items() if weight > QUOTED_WEIGHT]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    (pa.int32(), pa.bool_(), pa.int32()))], ["term", "repeated", "toxic"])
    return run


def _score(lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = lexicon.value
        automaton = LexiconAutomaton(model)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                found = _found(automaton, [(t or "").lower() for t in part.column("text").to_pylist()])
                logits = np.array([model.prior + sum(model.weight(term, uses) * weight for term, (uses, weight) in terms.items())
                                   for terms in found])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30)))),
                    pa.array([[model.terms[t].rstrip(END) for t in sorted(terms)] for terms in found],
                             pa.list_(pa.string()))], ["doc_id", "score", "terms"])
    return run


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Toxicity of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``score`` (0 to 1) and ``terms``, the lexicon terms
    found. Null and empty texts get the score of a text without any.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.make_valid_utf8("text").alias("text"))
            .mapInArrow(_score(shared), "doc_id long, score double, terms array<string>"))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").join(labels.select("doc_id", "toxic").where("toxic is not null"), "doc_id")


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of the ``documents`` table, learnt from two thirds of its ``labels``."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    lexicon = learn_lexicon(labelled_documents(docs, labels.where(~held_out(3, 1))))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "terms")
