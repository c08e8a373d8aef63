"""Finding and masking personal data in texts.

Patterns propose spans, checksums and range checks confirm them, and words in
front of a span raise the score of kinds that a pattern alone cannot settle.

Confirmed by their own form: ``email``, ``ip`` (parts up to 255), ``card`` (12
to 19 digits with a valid Luhn sum), ``phone`` (international, 9 to 15 digits)
and ``iban`` (mod 97). Only with a fitting context word: ``secret`` (keys and
tokens), ``tax_id`` and ``local_phone``.

Offsets count code points; ends are exclusive. Every pattern is matched in
time linear in the text, also in very long words or digit runs.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderly.llm.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("iban", "secret", "tax_id", "local_phone")
THRESHOLD = 0.5
CONTEXT_CHARS = 48

_LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}")
_TAX_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
_ANY = re.compile(r"[@0-9]")

# Pattern, score of the pattern alone, and words that add 0.5 when they stand
# shortly before the span.
_BY_CONTEXT = {
    "secret": (_SECRET, 0.2, re.compile(r"(?i)(?:token|secret|passw(?:or)?d|api[ _-]?key|access[ _-]?key|private[ _-]?key)\W{0,12}$")),
    "tax_id": (_TAX_ID, 0.3, re.compile(r"(?i)\b(?:ssn|social security|tax id|taxpayer)\b")),
    "local_phone": (_LOCAL_PHONE, 0.3, re.compile(r"(?i)\b(?:phone|tel|telephone|mobile|cell|fax|call)\b")),
}


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = ord(digit) - 48
        if place % 2:
            value = value * 2 - 9 if value > 4 else value * 2
        total += value
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL_CHARS))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, done))
            at = text.find("@", done)
        else:
            done = at + 1
            at = text.find("@", done)
    return found


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans whose own form confirms them, by start and then kind."""
    found = [("email", s, e) for s, e in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m.groups()]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m.group()) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def added_spans(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans that need a check sum over letters or a context word, where no
    known span (sorted by start) lies."""
    found = []
    for m in _IBAN.finditer(text):
        code = m.group().replace(" ", "")
        if 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
            found.append(("iban", *m.span()))
    for kind, (pattern, score, context) in _BY_CONTEXT.items():
        for m in pattern.finditer(text):
            if context.search(text[max(0, m.start() - CONTEXT_CHARS) : m.start()]):
                score_here = score + 0.5
            else:
                score_here = score
            if score_here >= THRESHOLD:
                found.append((kind, *m.span()))
    if not found:
        return found
    # Of the known spans that start before a new one ends, the farthest end decides.
    starts, ends = [b for _, b, _ in known], list(accumulate((e for _, _, e in known), max))
    before = [bisect_left(starts, end) for _, _, end in found]
    return [s for s, n in zip(found, before) if not n or ends[n - 1] <= s[1]]


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of a text by start and then kind; none for null."""
    if not text or not (_ANY.search(text) or _SECRET.search(text)):
        return []
    base = base_spans(text)
    return sorted(base + added_spans(text, base), key=lambda s: (s[1], KINDS.index(s[0])))


def mask_text(text: str | None) -> str | None:
    """Replace personal data by its kind in brackets, until none is left."""
    while spans := find_spans(text):
        parts, done = [], 0
        for kind, start, end in spans:
            if start >= done:
                parts += [text[done:start], f"[{kind.upper()}]"]
            done = max(done, end)
        text = "".join(parts) + text[done:]
    return text


@F.pandas_udf(StringType())
def _spans_of(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: ",".join(f"{k}:{s}:{e}" for k, s, e in find_spans(t)))


@F.pandas_udf(StringType())
def _masked(texts: pd.Series) -> pd.Series:
    return texts.map(mask_text, na_action="ignore")


def personal_spans(text: Column) -> Column:
    """Spans of a text as ``array<struct<kind, start, end>>``, by start and
    then kind; empty for null and for texts without any."""
    items = F.filter(F.split(_spans_of(text), ","), lambda s: s != "")
    return F.transform(items, lambda s: F.struct(
        F.split_part(s, F.lit(":"), F.lit(1)).alias("kind"),
        F.split_part(s, F.lit(":"), F.lit(2)).cast("long").alias("start"),
        F.split_part(s, F.lit(":"), F.lit(3)).cast("long").alias("end"),
    ))


def mask_documents(docs: DataFrame) -> DataFrame:
    """The same documents with personal data masked; null texts stay null and
    ``n_chars`` follows the new text."""
    return docs.withColumn("text", _masked("text")).withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")
    )


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, all spans, and a
    digest of those that their own form confirms."""
    docs = read_table(spark, source_dir, "documents")
    found = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    base = of_kinds(*BASE_KINDS)
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))
