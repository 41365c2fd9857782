"""Pseudonyms for personal data that keep its format.

Numbers and dates in a text are validated (card numbers by their check digit, dates by the
calendar, bank accounts by their check number, addresses by their ranges), then permuted with a keyed Feistel network over exactly
the values of their format.  The pseudonym of a card number is again a valid card number of that
length, and so on.  The permutation depends on the value and the key alone, so equal values get
equal pseudonyms in all documents, and whoever holds the key can undo them.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from math import prod
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from playlens.llm.texts import map_texts

ROUNDS = 10
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY


def permute(value: int, size: int, key: bytes, kind: str, inverse: bool = False) -> int:
    """A keyed one-to-one mapping of 0 .. size-1 onto itself: a Feistel network over the next
    even number of bits, repeated until the result is below ``size``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    tweak = f"{kind}:{size}:".encode()

    def f(r: int, x: int) -> int:
        data = tweak + bytes([r]) + x.to_bytes(half // 8 + 1, "big")
        return int.from_bytes(hashlib.blake2b(data, key=key).digest(), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for r in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            left, right = (right ^ f(r, left), left) if inverse else (right, left ^ f(r, right))
        value = left << half | right
        if value < size:
            return value


Change = Callable[[int, int], int]


def _spelled(text: str, change: Change) -> str:
    """Permute letters and digits as one number with a digit per character; keep the rest."""
    radix = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in text]
    value = 0
    for c, r in zip(text, radix):
        value = value * r + (0 if r == 1 else int(c) if r == 10 else ord(c.lower()) - 97)
    value = change(value, prod(radix))
    out = []
    for c, r in zip(reversed(text), reversed(radix)):
        value, d = divmod(value, r)
        out.append(c if r == 1 else str(d) if r == 10 else chr(d + (65 if c.isupper() else 97)))
    return "".join(reversed(out))


def _check_digit(body: str) -> int:
    doubled = (int(c) * (2 - i % 2) for i, c in enumerate(reversed(body)))
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _digits_into(text: str, digits: str) -> str:
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in text)


def _card(text: str, change: Change) -> str | None:
    digits = "".join(filter(str.isdigit, text))
    if not 13 <= len(digits) <= 19 or _check_digit(digits[:-1]) != int(digits[-1]):
        return None
    body = f"{change(int(digits[:-1]), 10 ** (len(digits) - 1)):0{len(digits) - 1}}"
    return _digits_into(text, body + str(_check_digit(body)))


# The digits in the groups of a card number, where it is not written in one piece.
CARD_GROUPS = {(4, 4, 4, 4), (4, 4, 4, 4, 3), (4, 6, 5), (4, 6, 4), (4, 3, 3, 3)}
USUAL_CARD = re.compile(r"(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}|\d{3}\1\d{3}\1\d{3}))(?!\d)")


def _card_ends(m: re.Match) -> Iterator[int]:
    """Where a card number that begins at this match may end, since an expiry date, a security code or an
    address can follow it: first after groups as cards have them, then anywhere else before a
    separator, and the longest first.  Other groups give way to a usual number that begins among them."""
    sizes = [len(g) for g in re.split("[ -]", m[0])]
    ends = [(n, m.start() + sum(sizes[:n]) + n - 1) for n in range(len(sizes), 0, -1) if sum(sizes[:n]) >= 13]
    usual = [end for n, end in ends if n == 1 or tuple(sizes[:n]) in CARD_GROUPS]
    yield from usual
    later = [m.start() + g.start() for g in re.finditer(r"(?<=[ -])\d", m[0])]
    for _, end in ends:
        if end not in usual and not any(_usual_card(m.string, at) for at in later if at < end):
            yield end


def _usual_card(text: str, at: int) -> bool:
    m = USUAL_CARD.match(text, at)
    return bool(m) and _card(m[0], lambda value, size: value) is not None


def _phone(text: str, change: Change) -> str | None:
    digits = "".join(filter(str.isdigit, text))
    keep = len(digits) - 10  # the country code
    if not 0 <= keep <= 3:
        return None
    return _digits_into(text, digits[:keep] + f"{change(int(digits[keep:]), 10**10):010}")


def _address(text: str, change: Change) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, change(int.from_bytes(bytes(parts), "big"), 1 << 32).to_bytes(4, "big")))


def _date(text: str, change: Change) -> str | None:
    separator = text[4]
    try:
        day = datetime.date(*map(int, text.split(separator))).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < DAYS:
        return None
    return datetime.date.fromordinal(FIRST_DAY + change(day, DAYS)).strftime(f"%Y{separator}%m{separator}%d")


@cache
def _days(late: bool, digits: tuple[bool, bool] | None) -> list[int]:
    """The days that can stand for each other in a short date: those after the 12th tell which part is the month,
    and where zeros are left out, days and months of one digit stay so."""
    dates = ((n, datetime.date.fromordinal(FIRST_DAY + n)) for n in range(DAYS))
    return [n for n, d in dates if (d.day > 12) == late and digits in (None, (d.day < 10, d.month < 10))]


def _short_date(text: str, change: Change) -> str | None:
    """A date with the year last.  The month is the first part if the second is above 12; if both can be the
    month, so they can in the pseudonym."""
    first, separator, second, _, year = re.split("([./-])", text)
    month_first = int(second) > 12
    day, month = (second, first) if month_first else (first, second)
    try:
        date = datetime.date(int(year), int(month), int(day))
    except ValueError:
        return None
    if not 0 <= date.toordinal() - FIRST_DAY < DAYS:
        return None
    days = _days(date.day > 12, (date.day < 10, date.month < 10) if 1 in (len(day), len(month)) else None)
    place = bisect_left(days, date.toordinal() - FIRST_DAY)
    new = datetime.date.fromordinal(FIRST_DAY + days[change(place, len(days))])
    parts = [str(new.day).zfill(len(day)), str(new.month).zfill(len(month))]
    return separator.join([*(reversed(parts) if month_first else parts), str(new.year)])


def _run_ends(m: re.Match) -> Iterator[int]:
    """The ends of all runs of digits and capitals in a match, the last first."""
    return (m.start() + run.end() for run in reversed(list(re.finditer(r"[\dA-Z]+", m[0]))))


# Country codes have one digit (1 and 7), two (these) or three.
TWO_DIGIT_CODES = set("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split())
# Digits after the country code, where all numbers of a country have equally many.
NATIONAL_DIGITS = {"1": 10, "7": 10, "33": 9, "34": 9}


def _international(text: str, change: Change) -> str | None:
    begin = 1 if text[0] == "+" else 2
    places = [i for i, c in enumerate(text) if i >= begin and c.isdigit() and text[i - 1 : i + 2] != "(0)"]
    digits = "".join(text[i] for i in places)
    keep = 1 if digits[0] in "17" else 2 if digits[:2] in TWO_DIGIT_CODES else 3
    n = len(digits) - keep
    if not 8 <= len(digits) <= 15 or n != NATIONAL_DIGITS.get(digits[:keep], n):
        return None
    out = list(text)
    for i, c in zip(places[keep:], f"{change(int(digits[keep:]), 10**n):0{n}}"):
        out[i] = c
    return "".join(out)


def _iban(text: str, change: Change) -> str | None:
    def check(account: str) -> str:
        return f"{98 - int(''.join(str(int(c, 36)) for c in account.replace(' ', '') + text[:2] + '00')) % 97:02}"

    if len(text.replace(" ", "")) < 15 or check(text[4:]) != text[2:4]:
        return None
    account = _spelled(text[4:], change)
    return text[:2] + check(account) + account


def _social(text: str, change: Change) -> str | None:
    area, group, serial = text.split("-")
    if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000":
        return None
    areas = [a for a in range(1, 900) if a != 666]
    value = (areas.index(int(area)) * 99 + int(group) - 1) * 9999 + int(serial) - 1
    value, serial_ = divmod(change(value, len(areas) * 99 * 9999), 9999)
    area_, group_ = divmod(value, 99)
    return f"{areas[area_]:03}-{group_ + 1:02}-{serial_ + 1:04}"


def _mail(text: str, change: Change) -> str:
    name, at, host = text.partition("@")
    return _spelled(name, change) + at + host


def _hex(text: str, change: Change) -> str | None:
    if text.isdigit():
        return None
    out = f"{change(int(text, 16), 16 ** len(text)):0{len(text)}x}"
    return out.upper() if text.upper() == text else out


class Format(NamedTuple):
    kind: str
    pattern: str
    replace: Callable[[str, Change], str | None]
    ends: Callable[[re.Match], Iterable[int]] = lambda m: (m.end(),)  # in the order in which they are tried


# In this order: the first format whose pattern and validation hold decides.
FORMATS = [
    Format("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _mail),
    Format("secret", r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])", _hex),
    Format("iban", r"(?<![A-Za-z0-9])[A-Z]{2}\d\d(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])", _iban, _run_ends),
    Format("date", r"(?<![\d-])\d{4}(?:-\d\d-|/\d\d/)\d\d(?![\d-])", _date),
    Format("date", r"(?<!\d)(?<!\d[./-])\d{1,2}([./-])\d{1,2}\1\d{4}(?![./-]?\d)", _short_date),
    Format("social", r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", _social),
    Format("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    Format(
        "phone",
        r"(?<![\d+])(?:\+|00(?=[1-9]\d{0,2} ))[1-9]\d{0,2}(?: ?\(\d{1,5}\))?(?:[ ./-]?\d){4,14}(?![./-]?\d)",
        _international,
        _run_ends,
    ),
    Format("card", r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)", _card, _card_ends),
    Format("phone", r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)", _phone),
]


# Every value holds a digit or an at sign, and begins at most in the run of characters before it.
SPOT = re.compile(r"[\d@]")
COMPILED = [(f.kind, re.compile(f.pattern), f.replace, f.ends) for f in FORMATS]


def _value_at(text: str, at: int, key: bytes) -> tuple[str, int, str] | None:
    """The first format that holds at this place: its kind, the value's end, the pseudonym."""
    for kind, pattern, replace, ends in COMPILED:
        m = pattern.match(text, at)
        for end in ends(m) if m else ():
            if new := replace(text[at:end], lambda value, size: permute(value, size, key, kind)):
                return kind, end, new
    return None


def pseudonymize_text(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with its personal data replaced, and what was replaced: kind and the place in the
    given text, in code points."""
    out, found = [], []
    done = tried = 0
    while spot := SPOT.search(text, tried):
        begin = spot.start()
        while begin > tried and not text[begin - 1].isspace():
            begin -= 1
        for at in range(begin, spot.end()):
            if value := _value_at(text, at, key):
                kind, end, new = value
                out += [text[done:at], new]
                found.append({"kind": kind, "start": at, "length": end - at})
                done = tried = end
                break
        else:
            tried = spot.end()
    return "".join([*out, text[done:]]), found


def pseudonymize(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, replaced)`` of every document: the whole text with pseudonyms in place of
    personal data, and a list of ``(kind, start, length)`` in the given text.  Numbers that fail
    their format's validation stay as they are.  ``key`` is secret, 16 to 64 bytes long."""
    if not 16 <= len(key) <= 64:
        raise ValueError("the key must have 16 to 64 bytes")

    def task(batches: Iterator) -> Iterator[dict[str, pa.Array]]:
        for ids, texts in batches:
            done = [pseudonymize_text(t.decode(), key) for t in texts]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))
            yield {
                "doc_id": ids,
                "text": pa.array([t for t, _ in done], pa.string()),
                "replaced": pa.array([f for _, f in done], kind),
            }

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, text string, replaced array<struct<kind:string,start:int,length:int>>"
    return map_texts(docs, task, schema, id_col, text_col)
