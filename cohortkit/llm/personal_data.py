"""Finding and masking personal data, also where it is disguised.

Plain e-mail addresses, IP addresses, payment card and phone numbers are found by pattern.
Texts then pass through a chain of transducers that write look-alike characters as ASCII,
spelled digits as digits, and "(at)" or "dot" as the characters they stand for; those that
come out changed are searched again. Every character of the result knows which part of the
source it came from, so what is found there is reported as a span of the original text.

Spans are counted in code points, the end exclusive. Null texts count as empty.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9][0-9.]*+")
# Only whole digit runs can start a match, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for domain in _DOMAIN.finditer(text):
        start = at = domain.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end


def _passes_luhn(digits: list[str]) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def detect(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, index in KINDS)`` of plain identifiers, in order."""
    found = [(a, b, 0) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for run in _DOTTED.finditer(text):
            for m in _IP.finditer(text, *run.span()) if run[0].count(".") > 2 else ():
                parts = [p.lstrip("0") for p in m[0].split(".")]
                if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
                    found.append((*m.span(), 1))
        for m in _CARD.finditer(text):
            if len(m[0]) >= 14:
                digits = _DIGIT.findall(m[0])
                if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                    found.append((*m.span(), 2))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                    found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _lookalikes() -> dict[str, str]:
    """Characters that read as one ASCII character, or as nothing."""
    table = dict(zip("АВЕКМНОРСТУХІЈЅаеорсухіјѕԁɡΑΒΕΖΗΙΚΜΝΟΡΤΥΧνορ",
                     "ABEKMHOPCTYXIJSaeopcyxijsdgABEZHIKMNOPTYXvop"))
    table |= dict.fromkeys("​‌‍⁠﻿­", "")
    table |= dict.fromkeys("      　", " ")
    table |= dict.fromkeys("‐‑‒–—−", "-")
    # Full-width forms, mathematical letters and digits, and digits of other scripts.
    for code in (*range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)):
        plain = unicodedata.normalize("NFKC", chr(code))
        if len(plain) == 1 and plain.isascii():
            table[chr(code)] = plain
    for code in range(0x660, 0xFF00):
        if unicodedata.category(chr(code)) == "Nd":
            table[chr(code)] = str(unicodedata.digit(chr(code)))
    return table


LOOKALIKES = _lookalikes()
DIGIT_WORDS = {w: str(i) for i, w in enumerate(
    "zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_DIGIT_WORD = rf"\b(?:{'|'.join(DIGIT_WORDS)})\b"
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_DOT = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}| dot )"

_LOOKALIKE = re.compile("[" + re.escape("".join(LOOKALIKES)) + "]")
# Digit words in a row; blanks and hyphens between two of them go.
_SPELLED = re.compile(rf"{_DIGIT_WORD}(?:[ -](?={_DIGIT_WORD}))?", re.I)
_PLUS = re.compile(r"\bplus (?=[0-9])", re.I)
# A bare "at" counts only before a name that is followed by a disguised dot.
_AT = re.compile(rf"{_OPEN}(?:at|@){_CLOSE}| at (?=[A-Za-z0-9-]+{_DOT}[A-Za-z0-9])", re.I)
_DOTS = re.compile(_DOT, re.I)


@dataclass
class Rewritten:
    """A text whose characters know the start and end of their source."""
    text: str
    starts: list[int] | range
    ends: list[int] | range

    def replace(self, pattern: re.Pattern, value) -> Rewritten:
        """Replace each match by ``value(match)``, whose characters all stand for it."""
        text, starts, ends, at = [], [], [], 0
        for match in pattern.finditer(self.text):
            a, b = match.span()
            new = value(match[0])
            text += self.text[at:a], new
            starts += [*self.starts[at:a], *[self.starts[a]] * len(new)]
            ends += [*self.ends[at:a], *[self.ends[b - 1]] * len(new)]
            at = b
        if not at:
            return self
        return Rewritten("".join([*text, self.text[at:]]), [*starts, *self.starts[at:]],
                         [*ends, *self.ends[at:]])


def undisguise(text: str) -> Rewritten:
    """``text`` as it reads; the very same string if it holds no disguise."""
    out = Rewritten(text, range(len(text)), range(1, len(text) + 1))
    if not text.isascii():
        out = out.replace(_LOOKALIKE, LOOKALIKES.__getitem__)
    out = out.replace(_SPELLED, lambda m: DIGIT_WORDS[m.rstrip(" -").lower()])
    out = out.replace(_PLUS, lambda m: "+")
    # Both patterns need a bracket or a spelled dot; looking for these first is much faster.
    if " dot " in out.text.lower() or any(c in out.text for c in "[({<"):
        out = out.replace(_AT, lambda m: "@").replace(_DOTS, lambda m: ".")
    return out


def find_spans(text: str) -> list[tuple[int, int, int, bool]]:
    """``(start, end, index in KINDS, plain)`` of all identifiers; disguised ones are added
    unless a plain one of their kind covers them."""
    plain = detect(text)
    found = [(*s, True) for s in plain]
    seen = undisguise(text)
    if seen.text is not text:
        own = [[s for s in plain if s[2] == kind] for kind in range(len(KINDS))]
        for a, b, kind in detect(seen.text):
            start, end = seen.starts[a], seen.ends[b - 1]
            before = bisect_right(own[kind], start, key=lambda s: s[0])
            if not before or own[kind][before - 1][1] < end:
                found.append((start, end, kind, False))
    return sorted(found, key=lambda s: (s[0], s[2], not s[3]))


_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()),
                                   T.StructField("start", T.IntegerType()),
                                   T.StructField("end", T.IntegerType()),
                                   T.StructField("plain", T.BooleanType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("plain", pa.bool_())]))


@F.arrow_udf(_SPANS)
def personal_data(texts: pa.Array) -> pa.Array:
    """Spans of personal data in each text."""
    return pa.array([[{"kind": KINDS[k], "start": a, "end": b, "plain": p}
                      for a, b, k, p in find_spans(text.as_py() or "")] for text in texts],
                    _ARROW_SPANS)


@F.arrow_udf(T.StringType())
def _mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        parts, at = [], 0
        for s in found or ():
            if s["end"] > at:
                if s["start"] >= at:
                    parts += text[at:s["start"]], f"[{s['kind'].upper()}]"
                at = s["end"]
        out.append("".join([*parts, text[at:]]) if parts else text)
    return pa.array(out, pa.string())


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets."""
    return docs.withColumn(text_column, _mask(text_column, personal_data(text_column)))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
