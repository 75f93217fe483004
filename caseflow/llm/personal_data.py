"""Finding personal data in texts.

Patterns propose spans, checks on the digits confirm or drop them, and words
just before a span raise its score.  Spans of the kinds in ``BASE_KINDS`` are
always reported once their checks pass; the other kinds must reach
``MIN_SCORE``, which the vaguer patterns only do next to a fitting word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from caseflow.llm.batches import small_batches, texts_of

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "national_id", "local_phone", "credential")
MIN_SCORE = 0.5
_CONTEXT = 48  # characters before a span in which its words are looked for


class Span(NamedTuple):
    """Personal data from character ``start`` up to, but without, ``end``."""

    kind: str
    start: int
    end: int
    score: float


_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_EMAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
_IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
# Characters of an account number by its country.
_IBAN_LENGTHS = {
    country: int(length)
    for length, countries in (
        entry.split(":")
        for entry in (
            "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK "
            "21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,OM,SO,TL "
            "24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST 26:IS,TR "
            "27:BI,DJ,FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV "
            "29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU"
        ).split()
    )
    for country in countries.split(",")
}
_IBAN_OF_LENGTH = {
    n: re.compile(r"[A-Z0-9](?: ?[A-Z0-9]){%d}\b" % (n - 1)) for n in set(_IBAN_LENGTHS.values())
}
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(
    r"(?<![0-9)(+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])"
)
# A private key goes on to its END line.  Without one it covers the header fields and lines of
# base64 that follow, of which only the last may be short.  Line ends may be written as \n.
_LINE_END = r"(?:\s|\\[rn])+"
_KEY_BODY = (
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,}END [A-Z ]{0,30}PRIVATE KEY-----"
    rf"|(?:{_LINE_END}[A-Z][A-Za-z-]*+: (?:(?!-----)[^\n\\])*+)*+(?:{_LINE_END}[A-Za-z0-9+/]{{20,}}+=*+)++"
    r"(?:[ \t]*(?:\r?\n|\\n)[ \t]*[A-Za-z0-9+/]++=*+(?=\s*?(?:\n|\Z)|\\|[\"']))?)?"
)
_CREDENTIAL = re.compile(
    r"\bAKIA[0-9A-Z]{16}\b"
    rf"|-----BEGIN [A-Z ]{{0,30}}PRIVATE KEY-----{_KEY_BODY}"
    r"|\b(?:[Pp]assw(?:or)?d|PASSWORD|[Ss]ecret|SECRET|[Tt]oken|TOKEN|[Aa][Pp][Ii][_-]?[Kk][Ee][Yy])"
    r"[\"']?[ \t]{0,3}[=:][ \t]{0,3}[\"']?[^\s\"']{8,}"
)
# Per vaguer kind: the score of its pattern alone, and words before it that add 0.4.
_SCORES = {
    "national_id": (0.3, re.compile(r"ssn|social|security|identity|passport|\bid\b", re.I)),
    "local_phone": (0.3, re.compile(r"phone|call|tel\b|mobile|cell|contact|fax", re.I)),
}


def luhn(digits: str) -> bool:
    """Whether a number ends in its Luhn check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an account number, country code first, has the right check digits."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Names are read leftwards from each ``@``, so long words without one cost nothing."""
    free = 0  # neither the last address nor a character before the last @ belongs to a name
    for match in _EMAIL_DOMAIN.finditer(text):
        at = match.start()
        before = text[max(free, text.rfind("@", free, at) + 1) : at]
        name = len(before) - len(before.rstrip(_EMAIL_NAME))
        free = match.end() if name else at + 1
        if name:
            yield at - name, match.end()


def find_personal_data(text: str) -> list[Span]:
    """All spans of a text, by start and then by kind."""
    spans = [Span("email", a, b, 0.9) for a, b in _emails(text)]
    if any(sign in text for sign in "=:-K"):  # one is part of every credential
        spans += [Span("credential", *m.span(), 0.8) for m in _CREDENTIAL.finditer(text)]
    if _DIGIT.search(text):
        spans += _numbers(text)
    kinds = BASE_KINDS + ADDED_KINDS
    return sorted(spans, key=lambda s: (s.start, kinds.index(s.kind), s.end))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers end where their country's length says, whatever capitals or digits follow.

    Those of countries without a known length end at the last word end with right check digits.
    """
    free = 0
    while start := _IBAN_START.search(text, free):
        a, free = start.start(), start.end()
        if length := _IBAN_LENGTHS.get(text[a : a + 2]):
            match = _IBAN_OF_LENGTH[length].match(text, a)
            ends = [match.end()] if match else []
        else:
            match = _IBAN.match(text, a)
            ends = [a + m.start() for m in re.finditer(r" |\Z", match[0])][::-1] if match else []
        for b in ends:
            if 15 <= len(account := text[a:b].replace(" ", "")) <= 34 and mod_97(account):
                yield a, b
                free = b
                break


def _numbers(text: str) -> list[Span]:
    """Spans that hold digits in every form."""
    spans = []
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in match[0].split(".")):
            spans.append(Span("ip", *match.span(), 0.8))
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            spans.append(Span("card", *match.span(), 0.9))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            spans.append(Span("phone", *match.span(), 0.8))
    base = list(spans)
    spans += [Span("iban", a, b, 0.95) for a, b in _ibans(text)]
    for kind, pattern in (("national_id", _NATIONAL_ID), ("local_phone", _LOCAL_PHONE)):
        score, words = _SCORES[kind]
        for match in pattern.finditer(text):
            a, b = match.span()
            near = score + 0.4 * bool(words.search(text, max(0, a - _CONTEXT), a))
            if near >= MIN_SCORE and not any(a < s.end and s.start < b for s in base):
                spans.append(Span(kind, a, b, near))
    return spans


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += text[done : span.start], f"[{span.kind.upper()}]"
        done = max(done, span.end)
    return "".join(parts) + text[done:]


def personal_data(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The personal data of every whole text, one row per document.

    Returns the document's id and ``spans``, an array of (kind, start, end,
    score) with positions in characters, by start.  Null and empty texts have
    no spans.  Repeated rows stay repeated, and other columns are left out.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    span_type = "array<struct<kind: string, start: long, end: long, score: double>>"
    fields = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
    )

    def find(batches) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            spans = [[s._asdict() for s in find_personal_data(t)] for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, pa.list_(fields))], names=[id_column, "spans"]
            )

    return docs.select(id_column, text_column).mapInArrow(
        find, f"`{id_column}` {id_type}, spans {span_type}"
    )


def redact_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same documents with the personal data in their texts replaced by its kind.

    Null texts stay null; no row and no other column changes.
    """
    at = docs.columns.index(text_column)

    def replace(batches) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [
                text and redact(text, find_personal_data(text))
                for text in batch.column(at).to_pylist()
            ]
            yield batch.set_column(at, text_column, pa.array(texts, pa.string()))

    return docs.mapInArrow(replace, docs.schema)
