"""Format-preserving pseudonymization of PII in text.

A value is replaced only if it passes checksum, range or date validation. A secret key then permutes
it within the valid values of the same format. This preserves text length (except for month names),
keeps equal values linkable across documents and formats, keeps distinct values distinct, and lets
the key holder restore the originals.
"""

import hashlib
import ipaddress
import re
import string
from collections.abc import Iterable, Sequence
from datetime import date
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, conv, sha2, substring, when

from ledgerferry.llm.batches import text_udf, sanitize_text
from ledgerferry.llm.date_notations import (
    DATE_PATTERN,
    date_format_signature,
    rewrite_date,
)
from ledgerferry.llm.feistel import FeistelPermutation

# PII formats to detect, in order of precedence.
PII_PATTERNS_BY_KIND = {
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ipv4": r"\d{1,3}(?:\.\d{1,3}){3}",
    "ipv6": r"(?i:[23][\da-f]{3}(?:::?[\da-f]{1,4}){2,7}(?:::)?)",
    "date": DATE_PATTERN,
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ .-]?\d){7,14}(?![/:]\d)",
}
EMAIL_PATTERN = (
    r"(?<![\w.%+-])(?P<email>[\w.%+-]{1,64}@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})"
)
NUMERIC_PII_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in PII_PATTERNS_BY_KIND.items()
)
# A number must not be part of a word or a longer number, though a time suffix may follow.
PII_CANDIDATE_PATTERN = re.compile(
    rf"{EMAIL_PATTERN}|(?a:(?<!\w)(?<!\d[.-])(?:{NUMERIC_PII_PATTERN})(?=T\d|(?!\w|[.-]\d)))"
)

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
# Area, group and serial of a US social security number.
SSN_PARTS = [n for n in range(1, 900) if n != 666], range(1, 100), range(1, 10_000)
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
HEXTETS_BY_WIDTH = [
    range(1),
    *(range(16**width, 16 ** (width + 1)) for width in range(4)),
]
# Each character in an email's local part is replaced with one from the same alphabet.
ALPHABETS = string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïñòóôõöøùúûüý"

PSEUDONYMIZED_SCHEMA = (
    "text string, findings array<struct<kind: string, start: int, end: int>>"
)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize card numbers, IBANs, SSNs, phone numbers, IP addresses, dates and emails.

    Returns the input columns with `text` rewritten, plus `findings`: the `kind`, `start` and `end`
    of each replacement, as zero-based code point offsets into the new text. An existing `findings`
    column is overwritten. Null and empty texts are unchanged and have no findings. When matches
    overlap, the first valid one is used. Rows are processed independently and texts in full, so
    duplicate rows produce identical output and empty input returns an empty DataFrame.
    """
    return _replace_pii(docs, _Permutation(key, direction=1))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymize` using the same key. The result has the same schema.

    A pseudonym is misparsed if its prefix happens to form a valid value with the preceding number.
    """
    return _replace_pii(docs, _Permutation(key, direction=-1))


def derive_key_from_corpus(docs: DataFrame) -> bytes:
    """Derive a key that can only be computed from all original texts, in any row order."""
    digests = docs.select(sha2(sanitize_text(), 256).alias("digest"))
    chunks = [
        conv(substring("digest", start, 16), 16, 10) for start in range(1, 65, 16)
    ]
    sums = digests.agg(
        *[F.sum(chunk.cast("decimal(28,0)")) for chunk in chunks]
    ).first()
    return hashlib.sha256(" ".join(map(str, sums)).encode()).digest()


def _replace_pii(docs: DataFrame, permutation: "_Permutation") -> DataFrame:
    def rewrite_batch(texts: pa.Array) -> list[tuple]:
        return [permutation.rewrite(text) for text in texts.to_pylist()]

    # Prefilter in the JVM: most texts have no PII candidates and need not be sent to Python.
    candidate_text = when(col("text").rlike("[0-9@]"), col("text"))
    rewritten = text_udf(rewrite_batch, PSEUDONYMIZED_SCHEMA)(
        sanitize_text(candidate_text)
    )
    text = coalesce(rewritten["text"], "text")
    return docs.withColumns({"text": text, "findings": rewritten["findings"]})


class _Permutation:
    """Keyed permutation of PII values.

    Each PII kind has a method that returns the replacement or raises ValueError on invalid input.
    """

    def __init__(self, key: bytes, direction: int):
        if not key:
            raise ValueError("pseudonyms need a secret key")
        self._key, self._direction = key, direction

    def rewrite(self, text: str) -> tuple[str | None, list[tuple[str, int, int]]]:
        """Return the rewritten text (None if nothing was replaced) and the findings."""
        segments, findings = [], []
        search_pos = copy_pos = length_delta = 0
        while match := PII_CANDIDATE_PATTERN.search(text, search_pos):
            try:
                replacement = getattr(self, match.lastgroup)(match[0])
            except ValueError:
                # A valid value may start inside a false positive, e.g. a card number after a year.
                search_pos = match.start() + 1
                continue
            start = match.start() + length_delta
            findings.append((match.lastgroup, start, start + len(replacement)))
            segments += [text[copy_pos : match.start()], replacement]
            search_pos = copy_pos = match.end()
            length_delta += len(replacement) - len(match[0])
        return "".join([*segments, text[copy_pos:]]) if findings else None, findings

    def card(self, value: str) -> str:
        """Permute a card number, keeping its first (network) digit and recomputing the checksum."""
        digits = _extract_digits(value)
        if digits[0] not in "23456" or digits[-1] != _luhn_check_digit(digits[:-1]):
            raise ValueError("not a card number")
        payload = digits[0] + self._permute_digits("card" + digits[0], digits[1:-1])
        return _replace_digits(value, payload + _luhn_check_digit(payload))

    def iban(self, value: str) -> str:
        """Permute an IBAN, keeping the country and all letters and recomputing the check digits."""
        country, account = value[:2], value[4:]
        if (
            value[2:4] != _iban_check_digits(country, account)
            or len(_extract_digits(account)) < 6
        ):
            raise ValueError("not a bank account")
        account = _replace_digits(
            account, self._permute_digits("iban" + country, _extract_digits(account))
        )
        return country + _iban_check_digits(country, account) + account

    def ssn(self, value: str) -> str:
        parts = self._permute("ssn", map(int, value.split("-")), SSN_PARTS)
        return "{:03}-{:02}-{:04}".format(*parts)

    def ipv4(self, value: str) -> str:
        octets = value.split(".")
        domains = [OCTETS_BY_WIDTH[len(octet)] for octet in octets]
        return ".".join(map(str, self._permute("ipv4", map(int, octets), domains)))

    def ipv6(self, value: str) -> str:
        """Permute an IPv6 address, keeping the first (registry) group and any optional zeros."""
        groups = ipaddress.IPv6Address(value).exploded.split(":")[1:]
        domains = [HEXTETS_BY_WIDTH[len(group.lstrip("0"))] for group in groups]
        permuted = filter(
            None, self._permute("ipv6", (int(group, 16) for group in groups), domains)
        )
        suffix = re.sub("[^0:][^:]*", lambda _: f"{next(permuted):x}", value[4:])
        return value[:4] + (suffix.upper() if value.isupper() else suffix)

    def phone(self, value: str) -> str:
        """Permute a phone number, keeping the first two (region) digits outside North America."""
        digits = _extract_digits(value)
        if digits[0] == "0":
            raise ValueError("no country or area code starts with 0")
        if value[0] == "+" and digits[0] != "1":
            region = digits[:2]
            return _replace_digits(
                value, region + self._permute_digits("phone" + region, digits[2:])
            )
        if digits[:-10] not in ("", "1") or len(digits) < 10:
            raise ValueError("not a North American number")
        # Area codes start at 200. Lower ones are only accepted after `+1`, and stay below 200.
        has_low_area_code = (
            value[0] == "+" and len(digits) == 11 and digits[-10] in "01"
        )
        number_range = (
            range(2 * 10**9) if has_low_area_code else range(2 * 10**9, 10**10)
        )
        [number] = self._permute("phone", [int(digits[-10:])], [number_range])
        return _replace_digits(value, f"{digits[:-10]}{number:010}")

    def date(self, value: str) -> str:
        ordinal_range = range(FIRST_DAY.toordinal(), LAST_DAY.toordinal() + 1)

        def permute_date(original: date) -> date:
            day = original
            while day is original or date_format_signature(
                day
            ) != date_format_signature(original):
                day = date.fromordinal(
                    *self._permute("date", [day.toordinal()], [ordinal_range])
                )
            return day

        return rewrite_date(value, permute_date)

    def email(self, value: str) -> str:
        """Permute the local part of an email address.

        The domain, punctuation, case and characters outside `ALPHABETS` are preserved.
        """
        local_part, domain = value.split("@")
        alphabets_by_pos = {
            pos: alphabet
            for pos, character in enumerate(local_part)
            for alphabet in ALPHABETS
            if character in alphabet + alphabet.upper()
        }
        if not alphabets_by_pos:
            raise ValueError("nothing to exchange")
        original = [local_part[pos].lower() for pos in alphabets_by_pos]
        permuted = self._permute(
            "email" + domain.lower(), original, list(alphabets_by_pos.values())
        )
        characters = list(value)
        for pos, character in zip(alphabets_by_pos, permuted, strict=True):
            characters[pos] = (
                character.upper() if local_part[pos].isupper() else character
            )
        return "".join(characters)

    def _permute(
        self, tweak: str, parts: Iterable, domains: Sequence[Sequence]
    ) -> list:
        """Encode `parts` as a mixed-radix integer and decode its neighbour in the keyed order."""
        rank = 0
        for part, domain in zip(parts, domains, strict=True):
            rank = rank * len(domain) + domain.index(part)
        feistel = FeistelPermutation(self._key, tweak, prod(map(len, domains)))
        rank = feistel.neighbour(rank, self._direction)
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def _permute_digits(self, tweak: str, digits: str) -> str:
        return "".join(self._permute(tweak, digits, [string.digits] * len(digits)))


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_digits(value: str, digits: str) -> str:
    digit_iter = iter(digits)
    return re.sub(r"\d", lambda _: next(digit_iter), value)


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - pos % 2) for pos, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(character, 36)) for character in account.replace(" ", "") + country
    )
    return f"{98 - int(number) * 100 % 97:02}"
