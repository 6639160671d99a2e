"""Tests that pseudonyms are format-preserving, valid, consistent and reversible with the key."""

import ipaddress
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from ledgerferry.llm.feistel import FeistelPermutation
from ledgerferry.llm.pseudonyms import derive_key_from_corpus, pseudonymize, restore
from tests.llm.corpora import (
    collect_by_doc_id,
    make_numbered_docs,
    make_edge_case_rows,
    get_executed_plan,
    prose,
)

# The key and all PII in this file are synthetic test data.
KEY = b"not a real secret"
PII_VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "ssn",
    "192.0.2.17": "ipv4",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29.2.1984": "date",
    "29/02/1984": "date",
    "Zoé.Roe_42@mail.example.com": "email",
}
NON_PII_TEXT = """4111111111111112, DE88 3704 0044 0532 0130 00, 666-05-1120, 078-00-1120,
    192.0.2.256, 1.2.3.4.5, 192.0.02.1, 1983-02-29, 1850-01-01, 102-555-0143, x4111111111111111,
    CC BY 4.0, 12 @ 3.50, @someone, 3.14159265358979, 30 February 1984, May 2020, 2020:12:30:45,
    rows[2000::2], 3 Marchers 1984"""


def get_pseudonyms(spark, values, key: bytes = KEY) -> dict[str, str]:
    rows = collect_by_doc_id(pseudonymize(make_numbered_docs(spark, values), key))
    return {value: rows[doc_id].text for doc_id, value in enumerate(values)}


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, str]:
    return get_pseudonyms(spark, PII_VALUES)


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1_000])
def test_feistel_round_trips_and_neighbour_has_no_fixed_points(size):
    cipher = FeistelPermutation(KEY, "test", size)
    domain = list(range(size))
    assert [cipher.decrypt(cipher.encrypt(value)) for value in domain] == domain
    permuted = [cipher.neighbour(value, 1) for value in domain]
    assert sorted(permuted) == domain and all(
        permuted[value] != value for value in domain
    )
    assert [cipher.neighbour(value, -1) for value in permuted] == domain


def test_pseudonyms_change_value_and_preserve_format(replaced):
    def get_format_mask(value: str) -> list:
        return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in value]

    assert all(
        new != old and get_format_mask(new) == get_format_mask(old)
        for old, new in replaced.items()
    )


def test_pseudonyms_are_valid_values(replaced):
    for card in ("4111111111111111", "3782-822463-10005"):
        reversed_digits = [
            int(digit) for digit in reversed(extract_digits(replaced[card]))
        ]
        doubled = "".join(str(2 * digit) for digit in reversed_digits[1::2])
        assert (sum(reversed_digits[::2]) + sum(map(int, doubled))) % 10 == 0
    iban = replaced["GB82WEST12345698765432"]
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.IPv4Address(replaced["192.0.2.17"])
    assert replaced["+44 20 7946 0958"].startswith("+44")


def test_pseudonyms_are_consistent_across_formats(replaced):
    assert (
        extract_digits(replaced["4111 1111 1111 1111"]) == replaced["4111111111111111"]
    )
    assert extract_digits(replaced["+1 (202) 555-0143"]) == "1" + extract_digits(
        replaced["202.555.0143"]
    )
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "02/29/1984": "%m/%d/%Y",
        "29.2.1984": "%d.%m.%Y",
    }
    assert (
        len(
            {datetime.strptime(replaced[day], fmt) for day, fmt in date_formats.items()}
        )
        == 1
    )


def test_pseudonyms_are_unique_and_key_dependent(spark):
    dates = [str(date(2020, 1, 1) + timedelta(n)) for n in range(400)]
    pseudonyms = get_pseudonyms(spark, dates)
    rekeyed = get_pseudonyms(spark, dates, b"another made-up key")
    assert len(set(pseudonyms.values())) == len(dates)
    assert sum(pseudonyms[day] == rekeyed[day] for day in dates) < 5


def test_findings_locate_all_pii_and_restore_recovers_text(spark):
    texts = [
        f"😀 {prose(0, 30_000)} | {' and '.join(PII_VALUES)}.",
        "at 2021-03-04T05:06 or 3/4/2021",
    ]
    pseudonymized_df = pseudonymize(make_numbered_docs(spark, texts), KEY)
    rows = collect_by_doc_id(pseudonymized_df)
    assert {texts[0][f.start : f.end]: f.kind for f in rows[0].findings} == PII_VALUES
    assert (
        not any(value in rows[0].text for value in PII_VALUES)
        and len(rows[1].findings) == 2
    )
    assert {
        doc_id: row.text
        for doc_id, row in collect_by_doc_id(restore(pseudonymized_df, KEY)).items()
    } == dict(enumerate(texts))


def test_adjacent_values_are_replaced_independently(spark, replaced):
    pairs = [(left, right) for left in PII_VALUES for right in PII_VALUES]
    actual = get_pseudonyms(spark, [" ".join(pair) for pair in pairs])
    assert actual == {
        f"{left} {right}": f"{replaced[left]} {replaced[right]}"
        for left, right in pairs
    }


def test_textual_and_numeric_dates_map_to_same_date(spark):
    date_formats = ["%Y-%m-%d", "%d %B %Y", "%B %d, %Y"]
    dates = [date(1984, 1, 1) + timedelta(n) for n in range(366)]
    pseudonyms = get_pseudonyms(
        spark, [day.strftime(fmt) for day in dates for fmt in date_formats]
    )
    for day in dates:
        [new_date] = {
            datetime.strptime(pseudonyms[day.strftime(fmt)], fmt).date()
            for fmt in date_formats
        }
        assert new_date != day


def test_textual_dates_preserve_language_and_case_and_round_trip(spark):
    dates = [
        "3. März 1984",
        "3 mars 1984",
        "3 de marzo de 1984",
        "MARCH 3RD, 1984",
        "9 AOÛT 2001",
    ]
    dates += ["21st May 1999", "May 12th 1999", "22nd April 1950", "01. April 1950"]
    text = "Born " + " or ".join(dates) + ", at 192.0.2.17."
    pseudonymized_df = pseudonymize(make_numbered_docs(spark, [text]), KEY)
    [row] = pseudonymized_df.collect()
    *new_dates, address = [
        row.text[finding.start : finding.end] for finding in row.findings
    ]
    assert row.text == f"Born {' or '.join(new_dates)}, at {address}."
    assert (
        not set(dates) & set(new_dates)
        and len({extract_digits(day) for day in new_dates[:4]}) == 1
    )
    assert [day.isupper() for day in new_dates] == [day.isupper() for day in dates]
    assert restore(pseudonymized_df, KEY).first().text == text


def test_ipv6_pseudonyms_are_valid_and_consistent_across_notations(spark):
    addresses = [
        "2001:db8::8a2e:70:7",
        "2001:0DB8:0000:0000:0000:8A2E:0070:0007",
        "2001:db8:5::",
    ]
    pseudonyms = get_pseudonyms(spark, addresses)
    compressed, expanded, _ = (
        ipaddress.IPv6Address(pseudonyms[address]) for address in addresses
    )
    assert compressed == expanded and all(
        len(new) == len(old) and new != old for old, new in pseudonyms.items()
    )
    assert (
        restore(make_numbered_docs(spark, [" ".join(pseudonyms.values())]), KEY)
        .first()
        .text.split()
        == addresses
    )


def test_detects_card_number_after_another_number(spark, replaced):
    card = "4111 1111 1111 1111"
    [text] = get_pseudonyms(spark, [f"since 1999 {card}"]).values()
    assert text == f"since 1999 {replaced[card]}"


def test_invalid_pii_candidates_are_unchanged(spark):
    [row] = pseudonymize(make_numbered_docs(spark, [NON_PII_TEXT]), KEY).collect()
    assert (row.text, row.findings) == (NON_PII_TEXT, [])


def test_edge_case_rows_and_empty_input_pass_through(odd_docs, no_docs):
    result = pseudonymize(odd_docs, KEY)
    assert (
        result.columns == odd_docs.columns
        and get_executed_plan(result).count("ArrowEvalPython") == 1
    )
    assert Counter(
        row[:3] for row in result.collect() if row.findings == []
    ) == Counter(make_edge_case_rows())
    assert pseudonymize(no_docs, derive_key_from_corpus(no_docs)).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymize(odd_docs, b"")


def test_derived_key_depends_on_content_not_row_order(spark):
    keys = [
        derive_key_from_corpus(make_numbered_docs(spark, texts))
        for texts in ("abc", "cba", "abd")
    ]
    assert keys[0] == keys[1] != keys[2]
