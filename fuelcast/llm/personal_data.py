"""Finding personal data by anchors and local parsers.

One Aho-Corasick pass over a text lists its anchors: at-signs, schemes, words
that announce an identifier, and digits in the company of other digits, dots or
a plus sign. Each kind of anchor has a parser that expands it to the boundaries
of an e-mail address, a network address, a card, phone or account number, and
validates it. Text without anchors is never parsed, and every parser works from
its anchor outwards, so the time grows with the length of the text however it is
built.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from string import ascii_letters, digits

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm.common import whole_text
from fuelcast.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "login", "account")
EMAIL, IP, CARD, PHONE, LOGIN, ACCOUNT = range(len(KINDS))

#: Words that announce an account or identity number, in English, German, French, Spanish and Italian.
CUES = (
    "account", "acct", "compte", "conto", "cuenta", "iban", "konto", "kontonummer", "pasaporte", "passaporto",
    "passeport", "passport", "reisepass", "social security", "ssn", "steuernummer", "tax id",
)

MAILBOX = ascii_letters + digits + "._%+-"
_domain = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_card = re.compile(r"[0-9]([\x20-]?[0-9])+")
_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_login = re.compile(r"://[^\s/?#@\"'<>]{1,256}@[A-Za-z0-9.-]{1,253}(:[0-9]{1,5})?")
#: What stands between a cue and its number, and the number with what may still belong to it.
_number = re.compile(
    r"(?:\x20?(?:no|nr|number|num|n°)\b\.?\x20?[:#=]?\x20?|\x20?[:#=]\x20?|\x20(?=[A-Z]))"
    r"([A-Z]{0,2}[0-9](?:[\x20-]?[A-Z0-9]){5,40})(?![A-Za-z0-9])")


def digits_of(text: str) -> list[int]:
    return [int(c) for c in text if c in digits]


def passes_luhn(number: list[int]) -> bool:
    """The checksum of payment cards: every second digit from the right counts double."""
    return (sum(number[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in number[-2::-2])) % 10 == 0


def is_international(number: str) -> bool:
    """The check of international account numbers: the remainder by 97 is 1, with letters read as 10 to 35."""
    return 15 <= len(number) <= 34 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def is_plain_number(number: str) -> bool:
    return 6 <= len(number) <= 18 and len(digits_of(number)) >= 6


class Parser:
    """Expands the anchors of one text; ``low`` is where the next find of each kind may begin."""

    def __init__(self, text: str):
        self.text, self.low = text, [0] * len(KINDS)

    def expand(self, kind: int, at: int, size: int) -> tuple[int, int] | None:
        """Start and end of the valid find of ``kind`` at an anchor, if there is one."""
        if at < self.low[kind]:
            return None
        return (self.email, self.ip, self.card, self.phone, self.login, self.account)[kind](at, size)

    def start_of(self, kind: int, at: int, letters: str) -> int:
        """How far back from ``at`` only ``letters`` stand."""
        low = self.low[kind]
        return low + len(self.text[low:at].rstrip(letters))

    def email(self, at: int, size: int):
        start, domain = self.start_of(EMAIL, at, MAILBOX), _domain.match(self.text, at + 1)
        found = start < at and domain is not None
        self.low[EMAIL] = domain.end() if found else at + 1
        return (start, domain.end()) if found else None

    def ip(self, at: int, size: int):
        match = _ip.match(self.text, self.start_of(IP, at, digits))
        self.low[IP] = match.end() if match else at + size - 1
        parts = [part.lstrip("0") for part in match[0].split(".")] if match else ["999"]
        return match.span() if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts) else None

    def card(self, at: int, size: int):
        match = _card.match(self.text, at)
        self.low[CARD] = match.end()
        number = digits_of(match[0]) if match.end() - at < 40 else []
        return match.span() if 14 <= len(number) <= 19 and passes_luhn(number) else None

    def phone(self, at: int, size: int):
        match = _phone.match(self.text, at)
        self.low[PHONE] = match.end() if match else at + size
        return match.span() if match and 10 <= len(digits_of(match[0])) <= 15 else None

    def login(self, at: int, size: int):
        match = _login.match(self.text, at)
        start = max(self.low[LOGIN], at - 20)
        start += len(self.text[start:at].rstrip(ascii_letters + digits + "+.-"))
        self.low[LOGIN] = match.end() if match else at + size
        return (start, match.end()) if match and start < at else None

    def account(self, at: int, size: int):
        match = None if at and self.text[at - 1].isalnum() else _number.match(self.text, at + size)
        if not match:
            return None
        looks_international = re.match("[A-Z]{2}[0-9]{2}([ -]?[A-Z0-9]){11}", match[1])
        is_valid = is_international if looks_international else is_plain_number
        # Capitals and digits after the number may be other words: leave out one group after the other.
        for end in [match.end()] + [match.start(1) + m.start() for m in re.finditer("[ -]", match[1])][::-1]:
            if is_valid(re.sub("[ -]", "", self.text[match.start(1):end])):
                self.low[ACCOUNT] = end
                return match.start(1), end
        return None


@cache
def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors, each with its kind and length."""
    found = {"@": EMAIL, "://": LOGIN}
    found |= {f"{a}.{b}": IP for a in digits for b in digits}
    found |= {f"{a}{between}{b}": CARD for a in digits for between in ("", " ", "-") for b in digits}
    found |= {f"+{a}": PHONE for a in digits}
    found |= {spelt: ACCOUNT for cue in CUES for spelt in (cue, cue.upper(), cue.capitalize(), cue.title())}
    automaton = ahocorasick.Automaton()
    for anchor, kind in found.items():
        automaton.add_word(anchor, (kind, len(anchor)))
    automaton.make_automaton()
    return automaton


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of all personal data in ``text``, sorted."""
    parser, spans = Parser(text), []
    for last, (kind, size) in anchors().iter(text):
        span = parser.expand(kind, last - size + 1, size)
        if span:
            spans.append((span[0], kind, span[1]))
    return sorted(spans)


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal``: an array of ``start``, ``end`` and ``kind``, by start and kind.

    Kinds are ``email``, ``ip``, ``card`` and ``phone``, and also ``login`` (a
    web address with a user name in it) and ``account`` (a number that a word
    such as IBAN or passport announces). Finds of one kind never overlap, those
    of different kinds may. Places are code points, ``end`` exclusive. A null
    or empty text has none. Other columns stay; one named ``personal`` is
    replaced.
    """
    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"start": s, "end": e, "kind": KINDS[k]} for s, k, e in personal_spans(t)] for t in texts])

    return docs.withColumn("personal", scan(whole_text()))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's finds: counts and a digest for the four base kinds, and all places."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str):
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("personal", lambda s: s["kind"].isin(*KINDS[:4]))
    return with_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *map(of_kind, KINDS[:4]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))
