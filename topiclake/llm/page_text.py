"""Main text of web pages, by a conditional random field over their text blocks.

A page is the sequence of its leaf blocks, the runs of text between block-level
tags. Each block's features are the tags and class names around it and a few
properties of its text. A linear-chain CRF weighs them together with whether the
neighbouring blocks belong to the article; Viterbi decoding picks the best
labelling of the whole page.

Labels for training come from pages whose authors marked the article up with
``article`` or ``main``. Since sites differ, every training page is also used
with other common containers in that element's place, and with typical page
furniture (comments, notices, forms and the like) inserted.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.llm.support import read_table, slices

TRAINING_PAGES = 300
# Longer pages are learnt in pieces of this many blocks.
PIECE_BLOCKS = 200

# Elements that start a new block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form frameset h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split())
# Elements whose text is never shown as page text.
HIDDEN_TAGS = frozenset(
    "annotation annotation-xml applet audio canvas datalist head iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split())
# Any other element, and any text, ends a head that is not closed.
HEAD_TAGS = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
# Elements that end others whose end tag was left out, and which ones.
CELLS, ROWS = ("td", "th"), ("td", "th", "tr")
SECTIONS = (*ROWS, "tbody", "thead", "tfoot", "caption")
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": CELLS, "th": CELLS, "tr": ROWS,
        "tbody": SECTIONS, "thead": SECTIONS, "tfoot": SECTIONS}
# Like browsers, nest no deeper than this: further elements stand beside each other.
DEEPEST = 512
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

ARTICLE_TAGS = frozenset(("article", "main"))
OTHER_CONTAINERS = ("main", "article", "div.content", "div.post", "div.entry", "div.story", "div.article-body",
                    "section.text", "div.main", "td.content", "div")
FURNITURE = ("div.comments", "section.comments", "ol.comment-list", "div.comment", "aside", "div.sidebar", "div.ad",
             "div.ads", "div.advert", "div.advertisement", "div.sponsored", "div.promo", "div.banner", "div.cookie",
             "div.cookie-notice", "div.notice", "div.consent", "div.popup", "form", "form.search", "div.newsletter",
             "div.subscribe", "div.share", "div.social", "div.related", "div.menu", "nav", "div.nav", "div.breadcrumb",
             "header", "div.header", "footer", "div.footer", "div.copyright", "div.tags", "div.login")


@dataclass
class Block:
    """A run of text with the block-level elements around it, as ``tag.class.class``."""

    path: tuple[str, ...]
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.hidden: list[str] = []
        self.links = 0
        self.blocks: list[Block] = []
        self.block: Block | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden == ["head"] and tag not in HEAD_TAGS:
            self.hidden.clear()
        if tag in HIDDEN_TAGS:
            self.hidden.append(tag)
        elif tag == "body":
            self.hidden.clear()
        if tag == "a":
            self.links += 1
        elif tag == "br" and self.block:
            self.block.parts.append("\n")
        if tag in BLOCK_TAGS:
            self.block = None
            if self.open and self.open[-1][0] == "p":
                self.open.pop()
            self._end_siblings(tag)
            if tag not in VOID_TAGS:
                del self.open[DEEPEST - 1:]
                names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
                self.open.append((tag, ".".join([tag, *names.lower().split()])))

    def _end_siblings(self, tag: str) -> None:
        """Close elements that ``tag`` ends, such as the list item before this one, but none of an outer list or table."""
        ended = ENDS.get(tag, ())
        outermost = len(self.open)
        for at in range(len(self.open) - 1, -1, -1) if ended else ():
            name = self.open[at][0]
            if name in ended:
                outermost = at
            elif name == "table" or tag in ("li", "dt", "dd") and name not in ("address", "div", "p"):
                break
        del self.open[outermost:]

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN_TAGS:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag):]
        elif tag == "a":
            self.links = max(self.links - 1, 0)
        elif tag in BLOCK_TAGS:
            self.block = None
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] == tag:
                    del self.open[at:]
                    break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN_TAGS:
            self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden.clear()
        if self.hidden:
            return
        if self.block is None:
            if not data.strip():
                return
            self.block = Block(tuple(name for _, name in self.open))
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if self.links:
            self.block.linked += len(data)


def blocks_of(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    return parser.blocks


@lru_cache(maxsize=100_000)
def _path_features(path: tuple[str, ...]) -> tuple[str, ...]:
    found = set()
    for name in path:
        tag, *classes = name.split(".")
        found.add(f"in {tag}")
        found.update(f"class {c}" for c in classes)
        found.update(f"class part {part}" for c in classes for part in c.replace("_", "-").split("-"))
    return (*sorted(found), f"parent {path[-1].split('.')[0]}" if path else "parent none")


def _text_features(block: Block) -> list[str]:
    text = block.text()
    share = block.linked / max(len(text), 1)
    return [f"length {min(len(text), 4096).bit_length()}", f"links {min(int(share * 4), 4)}",
            f"ends {text[-1:] in ('.', '!', '?', '”', '»')}", f"copyright {'©' in text[:40]}"]


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html", 1 << 20):
            pages = [json.dumps([(b.path, _text_features(b)) for b in blocks_of(html)])
                     for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(pages)], ["blocks"])


def _is_article(path: list[str]) -> bool:
    """In the marked article, and not in furniture within it."""
    tags = [name.split(".")[0] for name in path]
    start = next((i for i, tag in enumerate(tags) if tag in ARTICLE_TAGS), None)
    return start is not None and not any(name in FURNITURE for name in path[start + 1:])


def _varied(page: list, furniture: list, choose: random.Random) -> list[tuple[list[str], list[str], int]]:
    """A labelled page with its article in another container and furniture inserted."""
    container = choose.choice(OTHER_CONTAINERS)
    sure = choose.choice([i for i, (*_, label) in enumerate(page) if label])
    out = []
    for i, (path, features, label) in enumerate(page):
        if i == sure or label and choose.random() < 0.05:
            place = choose.choice(FURNITURE)
            for _ in range(choose.randint(1, 3)):
                inner = choose.choice(([], ["p"], ["div"], ["li"], ["ul", "li"]))
                outer = path[:-1] if choose.random() < 0.5 else ["html", "body"]
                out.append(([*outer, place, *inner], choose.choice(furniture), 0))
        out.append(([container if name.split(".")[0] in ARTICLE_TAGS else name for name in path], features, label))
    return out


@dataclass
class PageModel:
    """Weights of features, for a block being part of the article, and of neighbouring labels."""

    weights: dict[str, float]
    moves: np.ndarray


def _fit(pages: list[list[tuple[list[str], list[str], int]]], steps: int = 150) -> PageModel:
    """Maximise the labellings' conditional likelihood by gradient steps over all pages at once."""
    numbers: dict[str, int] = {}
    depth = max(map(len, pages))
    shape = (len(pages), depth)
    rows, columns, labels, mask = [], [], np.zeros(shape, np.int64), np.zeros(shape, bool)
    for i, page in enumerate(pages):
        for j, (path, features, label) in enumerate(page):
            labels[i, j], mask[i, j] = label, True
            for name in (*_path_features(tuple(path)), *features):
                rows.append(i * depth + j)
                columns.append(numbers.setdefault(name, len(numbers)))
    rows, columns = np.array(rows), np.array(columns)
    weights, moves = np.zeros(len(numbers)), np.zeros((2, 2))
    both = mask[:, 1:] & mask[:, :-1]
    seen = np.array([[(both & (labels[:, :-1] == a) & (labels[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    history = [np.zeros(len(numbers) + 4), np.zeros(len(numbers) + 4)]
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[columns], shape[0] * depth).reshape(shape)
        local = np.stack([np.zeros(shape), score], axis=2)
        forward, backward = np.zeros((*shape, 2)), np.zeros((*shape, 2))
        forward[:, 0] = local[:, 0]
        for j in range(1, depth):
            forward[:, j] = np.logaddexp(*(forward[:, j - 1, a, None] + moves[a] for a in (0, 1))) + local[:, j]
        for j in range(depth - 2, -1, -1):
            after = backward[:, j + 1] + local[:, j + 1]
            before = np.logaddexp(*(after[:, b, None] + moves[:, b] for b in (0, 1)))
            backward[:, j] = np.where(mask[:, j + 1, None], before, 0.0)
        total = np.logaddexp(forward[:, 0, 0] + backward[:, 0, 0], forward[:, 0, 1] + backward[:, 0, 1])
        chance = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None])
        pair = (forward[:, :-1, :, None] + moves + (local + backward)[:, 1:, None, :]) - total[:, None, None, None]
        expected = np.exp(np.where(both[..., None, None], pair, -np.inf)).sum(axis=(0, 1))
        errors = np.where(mask, labels - chance, 0.0).reshape(-1)
        gradient = np.append(np.bincount(columns, errors[rows], len(numbers)) - 0.05 * weights,
                             (seen - expected).reshape(-1) - 0.05 * moves.reshape(-1))
        history[0] = 0.9 * history[0] + 0.1 * gradient
        history[1] = 0.99 * history[1] + 0.01 * gradient ** 2
        change = 0.1 * history[0] / (1 - 0.9 ** step) / (np.sqrt(history[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, moves = weights + change[:-4], moves + change[-4:].reshape(2, 2)
    return PageModel(dict(zip(numbers, weights.tolist())), moves)


def learn_pages(pages: DataFrame, count: int = TRAINING_PAGES) -> PageModel:
    """Train on ``count`` of ``pages`` (``page_id``, ``html``), or all, that mark up their article.

    Pages are chosen by a hash of their id and take part whole. Without such pages the model knows
    the furniture and containers only, with made-up text properties.
    """
    marked = pages.where(F.col("html").rlike(r"(?i)<(article|main)[\s>]")).select(
        "page_id", F.make_valid_utf8("html").alias("html"))
    chosen = marked.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(count).distinct()
    rows = marked.join(F.broadcast(chosen), "page_id").select("html").mapInArrow(_described, "blocks string").collect()
    labelled = [[(path, features, int(_is_article(path))) for path, features in json.loads(r.blocks)]
                for r in sorted(rows)]
    labelled = [page for page in labelled if any(label for *_, label in page)] or [
        [(["html", "body", "nav", "li"], ["length 4", "links 4"], 0), (["html", "body", "article", "p"], ["length 9"], 1),
         (["html", "body", "article", "p"], ["length 8"], 1), (["html", "body", "footer"], ["length 6"], 0)]] * 50
    choose = random.Random(5)
    texts = [features for page in labelled for _, features, _ in page]
    rounds = -(-2 * count // len(labelled))
    examples = labelled + [_varied(page, texts, choose) for page in labelled * rounds]
    return _fit([page[at:at + PIECE_BLOCKS] for page in examples for at in range(0, len(page), PIECE_BLOCKS)])


def article_blocks(blocks: list[Block], model: PageModel) -> list[Block]:
    """The blocks that the likeliest labelling of the page puts in its article."""
    if not blocks:
        return []
    moves = model.moves.tolist()
    best, back = [0.0, 0.0], []
    for at, block in enumerate(blocks):
        score = sum(model.weights.get(name, 0.0) for name in (*_path_features(block.path), *_text_features(block)))
        if at:
            origins = [int(best[1] + moves[1][b] > best[0] + moves[0][b]) for b in (0, 1)]
            back.append(origins)
            best = [best[origins[b]] + moves[origins[b]][b] for b in (0, 1)]
        best[1] += score
    label = int(best[1] > best[0])
    chosen = [label]
    for origins in reversed(back):
        label = origins[label]
        chosen.append(label)
    return [block for block, keep in zip(blocks, reversed(chosen)) if keep]


def _extract(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html", 1 << 20):
                texts = [" ".join(block.text() for block in article_blocks(blocks_of(html or ""), model.value))
                         for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])
    return run


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space in page order. Returns ``page_id``,
    ``url``, ``text`` (empty if there is none, also for null HTML) and
    ``n_chars``, its number of characters.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.make_valid_utf8("url").alias("url"),
                         F.make_valid_utf8("html").alias("html"))
            .mapInArrow(_extract(shared), "page_id long, url string, text string, n_chars long"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the ``pages`` table."""
    pages = read_table(spark, tables_dir, "pages")
    return extract_text(pages, learn_pages(pages))
