"""Personal data by anchor expansion.

An Aho-Corasick automaton finds anchors in one pass over a text: at-signs, plus
signs before digits, digits, address schemes and cue words such as "account".
From each anchor a small deterministic parser moves outwards to the bounds of
an address or number and validates it.  Positions are code points, ends exclusive.

Kinds of spans:

* ``email``, ``ip`` (parts up to 255), ``card`` (12 to 19 digits with a valid check
  digit), ``phone`` (international form, 9 to 15 digits)
* ``login``: web addresses that hold a user name, ``account``: numbers that follow a
  cue word, ``iban``: bank accounts with valid check digits
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsvital.llm.common import table

KINDS = ("email", "ip", "card", "phone", "login", "account", "iban")
BASE_KINDS = KINDS[:4]
CUES = ("account", "acct", "passport", "ssn", "tax id", "customer no")

# What may stand in each part, read from an anchor outwards.
DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
SMALL = str.maketrans(LETTERS[26:], LETTERS[:26])
USER = frozenset(LETTERS + DIGITS + "._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@\"'<>]+@[A-Za-z0-9.-]+[^\s\"'<>]*")
NUMBER = re.compile(r"(?:\s*(?:number|no\.?|nr\.?|#|:|is))*\s*([A-Za-z0-9](?:[ -]?[A-Za-z0-9])*)", re.IGNORECASE)
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?")

Span = tuple[int, int, str]


def check_digit_holds(digits: str) -> bool:
    """Whether the last digit fits the others by the check rule of card numbers (every second digit doubled)."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _iban_holds(text: str) -> bool:
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


@cache
def _anchors():
    """The automaton; its values are the length of an anchor and its type."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for digit in DIGITS:
        found.add_word(digit, (1, "digit"))
        found.add_word(f"+{digit}", (2, "plus"))
    found.add_word("@", (1, "at"))
    found.add_word("://", (3, "scheme"))
    for cue in CUES:
        found.add_word(cue, (len(cue), "cue"))
    found.make_automaton()
    return found


def personal_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of all personal data in a text, by start, then in the order of ``KINDS``.

    Spans of one kind do not overlap; those of different kinds may.
    """
    found: list[Span] = []
    # Where the last match of each kind ended, valid or not: the next one starts there at the earliest.
    past = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        past[kind] = end
        if valid:
            found.append((start, end, kind))

    # Cue words count in any case.  Only ASCII letters are made small, which keeps all positions.
    for last, (length, anchor) in _anchors().iter(text.lower() if text.isascii() else text.translate(SMALL)):
        at = last + 1 - length
        if anchor == "digit":
            if at >= past["card"]:
                run = GROUPED.match(text, at)
                past["card"] = at + 1
                if run:
                    digits = re.sub("[ -]", "", run[0])
                    take("card", at, run.end(), 12 <= len(digits) <= 19 and check_digit_holds(digits))
                    _iban(text, at, past, take)
            if at >= past["ip"]:
                dotted = DOTTED.match(text, at)
                if dotted:
                    take("ip", at, dotted.end(), all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in dotted[0].split(".")))
                else:
                    # No later start inside this run of digits can do better.
                    past["ip"] = at + 1
                    while past["ip"] < len(text) and text[past["ip"]] in DIGITS:
                        past["ip"] += 1
        elif anchor == "at":
            start = at
            while start > past["email"] and text[start - 1] in USER:
                start -= 1
            host = HOST.match(text, at + 1)
            if start < at and host:
                take("email", start, host.end(), True)
        elif anchor == "plus" and at >= past["phone"]:
            number = PHONE.match(text, at)
            if number:
                take("phone", at, number.end(), 9 <= sum(c in DIGITS for c in number[0]) <= 15)
        elif anchor == "scheme" and at >= past["login"]:
            start = at
            while start > past["login"] and text[start - 1] in LETTERS:
                start -= 1
            login = LOGIN.match(text, at)
            if start < at and login:
                take("login", start, login.end(), True)
        elif anchor == "cue" and at >= past["account"]:
            number = NUMBER.match(text, last + 1)
            if number:
                short = re.match(r"(?:[A-Za-z]{0,3}[0-9][0-9 -]*[0-9])", number[1])
                if short and sum(c in DIGITS for c in short[0]) >= 6:
                    take("account", number.start(1), number.start(1) + short.end(), True)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _iban(text: str, at: int, past: dict[str, int], take) -> None:
    """An account number whose check digits start at ``at``, after the two letters of a country."""
    if at - 2 >= past["iban"]:
        number = IBAN.match(text, at - 2)
        if number and _iban_holds(number[0]):
            take("iban", at - 2, number.end(), True)


def masked(text: str) -> str:
    """``text`` with each stretch of personal data replaced by its kind, as in ``[EMAIL]``."""
    parts, at = [], 0
    for start, end, kind in personal_spans(text):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (structs of start, end and kind) for each row; NULL text counts as empty."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[{"start": s, "end": e, "kind": k} for s, e, k in personal_spans(t)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(scan, "doc_id long, spans array<struct<start:long,end:long,kind:string>>")


def listed(spans):
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its personal data by kind, a digest of the base kinds and the list of all spans."""
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return find_personal_data(table(spark, folder, "documents")).select(
        "doc_id",
        *[F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked and ``n_chars``, if there, brought up to date.

    All other columns are unchanged; NULL text stays NULL.
    """

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    # The struct keeps the result in one place, so that the texts are masked once.
    new = docs.select(F.struct("*").alias("row"), mask("text").alias("masked"))
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.coalesce(F.length("masked").cast(docs.schema["n_chars"].dataType), columns["n_chars"])
    return new.select(*[c.alias(n) for n, c in columns.items()])
