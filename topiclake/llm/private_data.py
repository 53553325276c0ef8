"""Personal data in texts: patterns propose, checksums confirm, nearby words decide.

A pattern proposes a span for each kind of data, and a check of its digits
(Luhn for payment cards, remainder 97 for bank accounts, value ranges for the
rest) confirms or drops it. Words close by, such as "phone" or "version", then
raise or lower its score.

E-mail and IP addresses, cards and international phone numbers count whatever
their score: they are the base spans. The others, which look like plain numbers
on their own, count from ``LEAST_SCORE`` on: cards and phone numbers next to
further digits, phone numbers without country code, bank accounts and social
security numbers.

All patterns take time in proportion to a text's length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.llm.support import read_table, slices

KINDS = ["email", "ip", "card", "phone", "iban", "ssn"]
LEAST_SCORE = 0.6
NEARBY_WORD = 0.3
BEFORE, AFTER = 48, 24

# Words in English, German, French and Spanish that make a kind likelier.
SUPPORTING = {
    "email": {"email", "mail", "contact", "kontakt", "courriel", "correo"},
    "ip": {"ip", "host", "server", "address", "adresse", "serveur", "servidor", "login"},
    "card": {"card", "credit", "debit", "visa", "mastercard", "amex", "karte", "kreditkarte", "carte", "tarjeta"},
    "phone": {"phone", "telephone", "tel", "call", "mobile", "cell", "fax", "whatsapp", "telefon", "handy", "anrufen",
              "téléphone", "portable", "appelez", "teléfono", "móvil", "llame"},
    "iban": {"iban", "account", "bank", "konto", "compte", "banque", "cuenta", "banco"},
    "ssn": {"ssn", "social", "security"},
}
# Words that introduce numbers of other meanings.
OPPOSING = {"version", "isbn", "build", "order", "invoice", "serial", "tracking", "bestellung", "rechnung",
            "commande", "facture", "pedido", "factura"}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?0?[0-9]{2,4}\)?[ ./-]{1,2}[0-9]{3,4}(?:[ .-]?[0-9]{2,4}){1,2}(?![\w-])", re.ASCII)
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_NUMBER = re.compile(r"[0-9]+")
_WORD = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    """Characters ``start`` up to ``end`` hold data of a ``kind``."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


def digits_of(text: str) -> str:
    return "".join(_NUMBER.findall(text))


def passes_luhn(digits: str) -> bool:
    """Whether a card number's last digit fits the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether an international account number's check digits fit."""
    account = account.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _is_card(text: str) -> bool:
    digits = digits_of(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            last = domain.end()
            yield start, last


def _matches(pattern: re.Pattern, text: str, confirm: Callable[[str], bool]) -> Iterator[tuple[int, int]]:
    return (m.span() for m in pattern.finditer(text) if confirm(m.group()))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Addresses, cards and international phone numbers: per kind the leftmost matches that are confirmed."""
    found = {
        "email": _emails(text),
        "ip": _matches(_IP, text, lambda m: all(len(n := p.lstrip("0")) < 4 and int(n or 0) < 256 for p in m.split("."))),
        "card": _matches(_DIGITS, text, _is_card),
        "phone": _matches(_PHONE, text, lambda m: 9 <= len(digits_of(m)) <= 15),
    }
    return [(kind, *span) for kind, spans in found.items() for span in spans]


def _cards_among_digits(text: str) -> Iterator[tuple[int, int]]:
    """Cards written in groups beside other numbers, such as an expiry date."""
    for run in _DIGITS.finditer(text):
        groups = [m.span() for m in _NUMBER.finditer(text, *run.span())]
        first = 0
        while first < len(groups) > 1:
            step = 1
            for last in range(first, min(first + 7, len(groups))):
                span = groups[first][0], groups[last][1]
                if last - first + 1 < len(groups) and text[span[0]] in "3456" and _is_card(text[slice(*span)]):
                    yield span
                    step = last - first + 1
                    break
            first += step


def _phones_before_digits(text: str) -> Iterator[tuple[int, int]]:
    """International numbers followed by further digits: as many whole groups as a number can have."""
    for match in _PHONE.finditer(text):
        count, end = 0, None
        if len(digits_of(match.group())) > 15:
            for group in _NUMBER.finditer(text, *match.span()):
                count += group.end() - group.start()
                if count > 15:
                    break
                end = group.end() if count >= 9 else None
        if end:
            yield match.start(), end


def further_spans(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Likely data that only nearby words can settle, with a first score."""
    for kind, score, spans in [
        ("card", 0.4, _cards_among_digits(text)),
        ("phone", 0.5, _phones_before_digits(text)),
        ("phone", 0.3, _matches(_LOCAL_PHONE, text, lambda m: 7 <= len(digits_of(m)) <= 12)),
        ("iban", 0.8, _matches(_IBAN, text, passes_mod97)),
        ("ssn", 0.4, _matches(_SSN, text, lambda m: True)),
    ]:
        yield from ((kind, *span, score) for span in spans)


def _nearby(text: str, kind: str, start: int, end: int) -> float:
    around = text[max(0, start - BEFORE):start] + " " + text[end:end + AFTER]
    words = {word.lower() for word in _WORD.findall(around)}
    return NEARBY_WORD * (bool(words & SUPPORTING[kind]) - bool(words & OPPOSING))


def find_spans(text: str) -> list[Span]:
    """All personal data of a text, by kind in the order of ``KINDS``, then by start.

    Spans that overlap a base span count only if they are bank accounts, which
    may hold digits that pass for a card; of other overlapping ones the first counts.
    """
    spans = [Span(kind, start, end, round(0.7 + _nearby(text, kind, start, end), 2), True)
             for kind, start, end in base_spans(text)]
    taken = sorted((s.start, s.end) for s in spans)
    more = sorted(((start, -end, kind, round(score + _nearby(text, kind, start, end), 2))
                   for kind, start, end, score in further_spans(text)))
    at = last = 0
    for start, end, kind, score in more:
        end = -end
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        free = start >= last and (kind == "iban" or at == len(taken) or taken[at][0] >= end)
        if free and score >= LEAST_SCORE:
            spans.append(Span(kind, start, end, score, False))
            last = end
    return sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def find_private_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns a row per row: ``doc_id`` and ``spans``, an array of kind, start
    and end (in characters, end exclusive), score from 0 to 1, and whether it
    is a base span. Texts that are null or empty have none; invalid UTF-8 is
    replaced by U+FFFD first. Other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()),
                      ("base", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [[s._asdict() for s in find_spans(text or "")] for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(span))],
                                                 ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.make_valid_utf8("text").alias("text")).mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: int, end: int, score: double, base: boolean>>")


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table: base spans counted by kind and digested, all spans listed."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.base & (s.kind == kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.base)
    return find_private_data(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
