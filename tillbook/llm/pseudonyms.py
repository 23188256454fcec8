"""Keyed pseudonyms that keep the format of personal data, so equal values stay linked."""

from __future__ import annotations

import datetime
import hashlib
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("card", "phone", "ip", "date", "email", "secret")
_ROUNDS = 8
_FIRST_DAY, _LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

_HAS_DIGIT = re.compile("[0-9]")
_NUMBERS = re.compile(
    r"(?P<ip>(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w]|\.[0-9]))"
    r"|(?P<date>(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![\w/-]))"
    r"|(?P<phone>\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){1,4}(?![\w]))"
    r"|(?P<card>(?<![\w.+-])[0-9](?:[ -]?[0-9]){12,18}(?![\w]))"
)
_EMAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
_SECRET = re.compile(
    r"(?i)(?P<name>\b(?:api[_-]?key|token|secret|password|passwd)\b\s*[=:]\s*[\"']?)(?P<value>[A-Za-z0-9_+/-]{8,})"
)
# International calling codes: those of one and two digits, and three digits for all others.
_COUNTRY = re.compile(r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})")


class Permutation:
    """A keyed permutation of 0..n-1 for any n, without fixed points.

    A Feistel network permutes the next larger even number of bits and is applied again
    until the result lies below n. Its inverse, a step by one and the
    network again make every value move.
    """

    def __init__(self, key: bytes):
        self.key = key

    def _feistel(self, x: int, half: int, use: str, back: bool) -> int:
        mask, size = (1 << half) - 1, (half + 7) // 8
        left, right = x >> half, x & mask
        for i in reversed(range(_ROUNDS)) if back else range(_ROUNDS):
            source = left if back else right
            text = f"{use}:{half}:{i}:{source}".encode()
            noise = int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=min(64, size + 8)).digest(), "big") & mask
            left, right = (right ^ noise, left) if back else (right, left ^ noise)
        return left << half | right

    def _walk(self, x: int, n: int, use: str, back: bool) -> int:
        half = max(1, ((n - 1).bit_length() + 1) // 2)
        x = self._feistel(x, half, use, back)
        while x >= n:
            x = self._feistel(x, half, use, back)
        return x

    def __call__(self, x: int, n: int, use: str) -> int:
        return self._walk((self._walk(x, n, use, True) + 1) % n, n, use, False) if n > 1 else x

    def characters(self, text: str, use: str) -> str:
        """Permute the ASCII letters and digits of a text within their own classes; the rest stays."""
        sets = [next((s for s in (string.digits, string.ascii_lowercase, string.ascii_uppercase) if c in s), "") for c in text]
        value, n = 0, 1
        for c, s in zip(text, sets):
            if s:
                value, n = value * len(s) + s.index(c), n * len(s)
        value, out = self(value, n, f"{use}:{''.join(s[:1] or '-' for s in sets)}"), []
        for c, s in zip(reversed(text), reversed(sets)):
            if s:
                value, at = divmod(value, len(s))
                c = s[at]
            out.append(c)
        return "".join(reversed(out))


def _check_digit(digits: str) -> str:
    """The digit that makes `digits` and it a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(shape: str, digits: str) -> str:
    """Put `digits` where the digits of `shape` are."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in shape)


def _card(text: str, permute: Permutation) -> str | None:
    digits = re.sub("[^0-9]", "", text)
    if _check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = permute.characters(digits[:-1], "card")
    return _refill(text, body + _check_digit(body))


def _phone(text: str, permute: Permutation) -> str | None:
    digits = re.sub("[^0-9]", "", text)
    country = _COUNTRY.match("+" + digits)
    digits = digits[len(country[0]) - 1:] if country else ""
    if not 6 <= len(digits) <= 14:
        return None
    # Without separators, so that a number is the same however it is written.
    return _refill(text, country[0][1:] + permute.characters(digits, "phone" + country[0]))


def _ip(text: str, permute: Permutation) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip").to_bytes(4, "big")))


def _date(text: str, permute: Permutation) -> str | None:
    form = "%Y-%m-%d" if text[4] == "-" else f"%d{text[2]}%m{text[2]}%Y"
    try:
        day = datetime.datetime.strptime(text, form).date().toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= day <= _LAST_DAY:
        return None
    moved = permute(day - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, "date") + _FIRST_DAY
    return datetime.date.fromordinal(moved).strftime(form)


_VALIDATED = {"card": _card, "phone": _phone, "ip": _ip, "date": _date}


def _hide(text: str, permute: Permutation, found: Counter) -> str:
    def number(match: re.Match) -> str:
        kind = match.lastgroup
        new = _VALIDATED[kind](match[0], permute)
        found[kind] += new is not None
        return match[0] if new is None else new

    def email(match: re.Match) -> str:
        name, at, host = match[0].rpartition("@")
        found["email"] += 1
        return permute.characters(name, "email" + host.lower()) + at + host

    def secret(match: re.Match) -> str:
        found["secret"] += 1
        return match["name"] + permute.characters(match["value"], "secret")

    if "=" in text or ":" in text:
        text = _SECRET.sub(secret, text)
    if "@" in text:
        text = _EMAIL.sub(email, text)
    return _NUMBERS.sub(number, text) if _HAS_DIGIT.search(text) else text


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in `docs.text` by pseudonyms of the same format.

    Valid card numbers (they stay valid), international phone numbers (they keep the
    country), IPv4 addresses, calendar dates of 1900 to 2099, names in e-mail addresses, and values assigned to
    a token, key or password are permuted under `key`. Equal values get equal
    pseudonyms in all documents, and no value stays as it was. Numbers that fail their validation are left alone.

    Returns every row with all its columns, `text` changed where something was found, and `replaced`, the
    number of replacements by kind, in place of any column of that name. `n_chars`, if there is one, is counted anew.
    Null and empty texts stay as they are.
    """
    kinds = "struct<" + ",".join(f"{k}:int" for k in KINDS) + ">"

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permute = Permutation(key)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts, counts = [], []
            for text in batch.column(at):
                found = Counter()
                text = text.as_py()
                texts.append(text and _hide(text, permute, found))
                counts.append({k: found[k] for k in KINDS})
            columns = list(batch.columns)
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            replaced = pa.array(counts, pa.struct([(k, pa.int32()) for k in KINDS]))
            yield pa.RecordBatch.from_arrays([*columns, replaced], names=[*batch.schema.names, "replaced"])

    plain = docs.drop("replaced")
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema]
    hidden = plain.mapInArrow(hide, ", ".join([*columns, f"replaced {kinds}"]))
    if "n_chars" in plain.columns:
        kind = plain.schema["n_chars"].dataType
        hidden = hidden.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars"))
    return hidden
