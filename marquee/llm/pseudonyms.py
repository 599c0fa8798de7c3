"""Replace personal numbers, dates, addresses and keys by format-preserving pseudonyms.

A value is found by its form and validated (check digits, calendar, ranges), read as a
number within the set of all values of its form, and moved to another member of that
set by a keyed Feistel network. Equal values get equal pseudonyms in every document,
different ones stay different, and whoever holds the key can reverse it. Numbers that
fail validation are left alone.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.llm.fingerprints import slices, text_bytes

# The session setting that holds the secret key. A session without one gets a random key,
# so its pseudonyms can't be linked with those of other sessions, nor reversed by anyone.
KEY_SETTING = "spark.marquee.pseudonymKey"
FEISTEL_ROUNDS = 8

ADDRESS = re.compile(r"(?<![\w.+%-])([A-Za-z0-9_.+%-]+)(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)")
# Secrets are long hexadecimal keys in quotes behind a name that says so.
SECRET = re.compile(r"((?:token|secret|key|password)\s*[=:]\s*[\"'])([0-9a-f]{16,}|[0-9A-F]{16,})(?=[\"'])", re.I)
IP = re.compile(r"(?<![\w.])(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})(?!\.?\d|[A-Za-z_])")
DATE = re.compile(r"(?<![\w/.-])(?:(\d{4})(-)(\d\d)-(\d\d)|(\d\d)([/.])(\d\d)\6(\d{4}))(?![/.-]?\w)")
PHONE = re.compile(r"(?<![\w+])\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\w)")
# Cards may have other numbers next to them, so this takes whole rows of digit groups.
CARDS = re.compile(r"(?<![\w.+-])\d(?:[ -]?\d){12,}(?![.-]?\w)")
GROUP = re.compile(r"\d+")
# Country codes of one and of two digits; all others have three.
SHORT_COUNTRY_CODES = {
    "1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49",
    "51", "52", "53", "54", "55", "56", "57", "58", "60", "61", "62", "63", "64", "65", "66", "81", "82", "84", "86",
    "90", "91", "92", "93", "94", "95", "98"}
# The first four digits of card numbers, by how many digits the number has: from, to.
ISSUERS = {
    13: [(4000, 4999)],
    14: [(3000, 3059), (3600, 3699), (3800, 3999)],
    15: [(3400, 3499), (3700, 3799)],
    16: [(2221, 2720), (3528, 3589), (4000, 4999), (5000, 5099), (5100, 5599), (5600, 5899), (6000, 6999)],
    17: [(6000, 6999)],
    18: [(6000, 6999)],
    19: [(4000, 4999), (5000, 5099), (5600, 5899), (6000, 6999)],
}
# How card numbers are written in groups.
GROUPINGS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3), (4, 3, 3, 3)}
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY
LETTERS = "abcdefghijklmnopqrstuvwxyz"


class Permutation:
    """Keyed permutations of 0 to size - 1, one for every kind of value and size."""

    def __init__(self, key: str) -> None:
        self.key = hashlib.blake2b(key.encode()).digest()

    def move(self, value: int, size: int, kind: str) -> int:
        """Where ``value`` goes; only by rare chance to itself."""
        if size < 2:
            return value
        half = max(1, (size - 1).bit_length() + 1 >> 1)
        while True:  # walk on until the result is a member again
            value = self._feistel(value, half, f"{kind}:{size}")
            if value < size:
                return value

    def _feistel(self, value: int, half: int, kind: str) -> int:
        mask = (1 << half) - 1
        left, right = value >> half, value & mask
        for turn in range(FEISTEL_ROUNDS):
            digest = hashlib.blake2b(f"{kind}:{turn}:{right}".encode(), key=self.key, digest_size=max(8, half // 8 + 1))
            left, right = right, left ^ (int.from_bytes(digest.digest()) & mask)
        return left << half | right


def luhn_digit(digits: str) -> str:
    """The check digit that makes a card number of these digits valid."""
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


def card_places(row: str) -> list[tuple[int, int]]:
    """Where a row of digit groups has numbers that an issuer could have given out.

    They are undivided or grouped as on cards; the undivided ones come first.
    """
    groups, places = [m.span() for m in GROUP.finditer(row)], []
    for i, (start, _) in enumerate(groups):
        for n in (1, 3, 4, 5):
            widths = tuple(to - at for at, to in groups[i:i + n])
            if len(widths) < n or n > 1 and widths not in GROUPINGS:
                continue
            first = int(row[start:start + 4]) if widths[0] >= 4 else 0
            if any(low <= first <= high for low, high in ISSUERS.get(sum(widths), [])):
                places.append((n > 1, -sum(widths), start, groups[i + n - 1][1]))
    return [(start, end) for _, _, start, end in sorted(places)]


def country_code(digits: str) -> str:
    """The country code that an international phone number starts with."""
    return next((digits[:n] for n in (1, 2) if digits[:n] in SHORT_COUNTRY_CODES), digits[:3])


def _refill(form: str, digits: str) -> str:
    """``form`` with its digits replaced in order."""
    fresh = iter(digits)
    return "".join(next(fresh) if c.isdigit() else c for c in form)


class Pseudonymizer:
    """Replaces every validated value of a text; ``found`` counts them."""

    def __init__(self, key: str) -> None:
        self.permutation = Permutation(key)
        self.found = 0

    def _digits(self, digits: str, kind: str) -> str:
        return str(self.permutation.move(int(digits), 10 ** len(digits), kind)).zfill(len(digits))

    def address(self, match: re.Match) -> str:
        """The name before the ``@``: letters stay letters, digits digits; case does not matter."""
        name, domain = match[1].lower(), match[2].lower()
        value, size = 0, 1
        for c in name:
            signs = LETTERS if c in LETTERS else "0123456789" if c.isdigit() else c
            value, size = value * len(signs) + signs.index(c), size * len(signs)
        value, out = self.permutation.move(value, size, f"address{domain}"), []
        for c in reversed(name):
            signs = LETTERS if c in LETTERS else "0123456789" if c.isdigit() else c
            value, place = divmod(value, len(signs))
            out.append(signs[place])
        self.found += 1
        fresh = "".join(reversed(out))
        return (fresh.upper() if match[1].isupper() else fresh) + match[2]

    def secret(self, match: re.Match) -> str:
        fresh = self.permutation.move(int(match[2], 16), 16 ** len(match[2]), "secret")
        self.found += 1
        return match[1] + format(fresh, "X" if match[2].isupper() else "x").zfill(len(match[2]))

    def ip(self, match: re.Match) -> str:
        parts = [int(x) for x in match.groups()]
        if max(parts) > 255:
            return match[0]
        self.found += 1
        return ".".join(map(str, self.permutation.move(int.from_bytes(bytes(parts)), 2 ** 32, "ip").to_bytes(4)))

    def date(self, match: re.Match) -> str:
        """ISO dates, and day and month first with slashes or dots, from 1900 to 2099."""
        year, month, day = (match[1], match[3], match[4]) if match[1] else (match[8], match[7], match[5])
        try:
            ordinal = datetime.date(int(year), int(month), int(day)).toordinal() - FIRST_DAY
        except ValueError:
            return match[0]
        if not 0 <= ordinal < DAYS:
            return match[0]
        self.found += 1
        fresh = datetime.date.fromordinal(self.permutation.move(ordinal, DAYS, "date") + FIRST_DAY)
        return fresh.isoformat() if match[1] else fresh.strftime(f"%d{match[6]}%m{match[6]}%Y")

    def phone(self, match: re.Match) -> str:
        """International numbers of 8 to 15 digits, however they are divided; the country code stays."""
        digits = re.sub(r"\D", "", match[0])
        if not 8 <= len(digits) <= 15:
            return match[0]
        self.found += 1
        code = country_code(digits)
        return _refill(match[0], code + self._digits(digits[len(code):], f"phone+{code}"))

    def cards(self, match: re.Match) -> str:
        """Numbers with a valid check digit, which the pseudonyms have too; the issuer's four digits stay."""
        row, taken = match[0], bytearray(len(match[0]))
        out = list(row)
        for start, end in card_places(row):
            digits = re.sub(r"\D", "", row[start:end])
            if any(taken[start:end]) or luhn_digit(digits[:-1]) != digits[-1]:
                continue
            self.found += 1
            taken[start:end] = b"\1" * (end - start)
            fresh = digits[:4] + self._digits(digits[4:-1], f"card{digits[:4]}")
            out[start:end] = _refill(row[start:end], fresh + luhn_digit(fresh))
        return "".join(out)

    def replace(self, text: str) -> str:
        for form, change in ((SECRET, self.secret), (ADDRESS, self.address), (IP, self.ip), (DATE, self.date),
                             (PHONE, self.phone), (CARDS, self.cards)):
            text = form.sub(change, text)
        return text


def _replace(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    pseudonyms = Pseudonymizer(key)
    for batch in slices(batches):
        column = batch.column("text")
        data, offsets = text_bytes(column)
        # Every value has a digit or an @; most texts have neither and pass as they are.
        seen = np.append(0, np.cumsum(((data >= 48) & (data <= 57)) | (data == 64)))
        rows = np.flatnonzero(seen[offsets[1:]] > seen[offsets[:-1]])
        counts, fresh = np.zeros(len(column), dtype=np.int64), []
        for i, text in zip(rows, column.take(pa.array(rows)).to_pylist(), strict=True):
            pseudonyms.found = 0
            fresh.append(pseudonyms.replace(text))
            counts[i] = pseudonyms.found
        mask = np.zeros(len(column), dtype=bool)
        mask[rows] = True
        text = pc.replace_with_mask(column, pa.array(mask), pa.array(fresh, column.type))
        yield batch.set_column(batch.schema.get_field_index("text"), "text", text) \
            .append_column("n_replaced", pa.array(counts))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``n_replaced``, the values replaced in each row.

    All other columns pass through, except that an existing ``n_replaced`` is replaced. Null and
    empty texts stay as they are.
    """
    docs = docs.drop("n_replaced")
    schema = StructType([*docs.schema]).add("n_replaced", "long")
    return docs.mapInArrow(lambda batches: _replace(batches, key), schema)


def session_key(spark: SparkSession) -> str:
    """The session's secret key; one is drawn and kept in the session's settings if there is none."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with pseudonyms for personal values."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymize(docs, session_key(spark))
