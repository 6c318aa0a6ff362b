import datetime
import hashlib
import hmac
import re

import pytest
from pyspark.sql import functions as F

from firmlink.llm import queries
from firmlink.llm.pseudonyms import pseudonymize, pseudonymize_text, restore_text
from tests.helpers import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

# The key and all PII values are synthetic test data.
KEY = "key of the test"
VALID_PII = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
    ],
    "phone": [
        "+1 (212) 555-0142",
        "212-555-0142",
        "+12125550142",
        "212.555.0142",
        "+44 20 7946 0958",
    ],
    "ssn": ["123-45-6789", "899-01-0001"],
    "iban": [
        "DE89 3704 0044 0532 0130 00",
        "DE89370400440532013000",
        "GB82 WEST 1234 5698 7654 32",
    ],
    "ip_address": ["192.0.2.17", "8.88.255.100"],
    "email": ["pat.doe42@example.com", "PAT.DOE42@EXAMPLE.COM"],
    "date": [
        "1984-02-29",
        "02/29/1984",
        "29.02.1984",
        "February 29, 1984",
        "29 February 1984",
    ],
}
DATES = [
    "25/12/1984",
    "12/25/1984",
    "Dec 25, 1984",
    "25 Dec 1984",
    "1/2/1984",
    "2.1.1984",
    "25/3/1984",
    "May 5, 2001",
]
EMAIL_ADDRESSES = ["jürgen.müller@example.de", "Иван.Петров@example.com"]
PII_WITH_ADJACENT_NUMBERS = [
    *(f"order {year} 4111 1111 1111 1111" for year in range(2020, 2040)),
    "BE68 5390 0754 7034 100 euros",
    "XY12 4111 1111 1111 1111",
    "4111 1111 1111 1111 4111 1111 1111 1111",
]
DAYS = [datetime.date(1999, 1, 1) + datetime.timedelta(days) for days in range(731)]
DATE_SEQUENCE_TEXTS = [
    " ; ".join(day.strftime(date_format) for day in DAYS)
    for date_format in ("%d/%m/%Y", "%-m/%-d/%Y", "%b %-d, %Y")
]
INVALID_PII = [
    *(
        "4111111111111112",
        "x4111111111111111",
        "0.4111111111111111",
        "666-45-6789",
        "123-00-6789",
        "256.1.1.1",
    ),
    *(
        "1.2.3.4.5",
        "DE88370400440532013000",
        "1983-02-29",
        "1899-12-31",
        "13/13/2000",
        "version 4.0",
        "12345",
    ),
]
PII_VALUES = [value for values in VALID_PII.values() for value in values]
IP_ADDRESSES = [f"7.7.{third}.{fourth}" for third in range(10) for fourth in range(10)]
LONG_TEXT = f"{generate_text(1, 60_000)} {' and '.join(PII_VALUES)}, 1984-02-29T10:00 {'a' * 100_000}"
TEXTS = [
    *PII_VALUES,
    *INVALID_PII,
    *IP_ADDRESSES,
    *EDGE_CASE_TEXTS,
    LONG_TEXT,
    PII_VALUES[0],
    f"{PII_VALUES[4]} {PII_VALUES[0]} {PII_VALUES[0]}!!",
]
TEXTS = [
    *DATES,
    *EMAIL_ADDRESSES,
    *PII_WITH_ADJACENT_NUMBERS,
    *DATE_SEQUENCE_TEXTS,
    *TEXTS,
]


@pytest.fixture(scope="module")
def results(spark):
    documents_df = make_documents_df(
        spark, [(None, text) for text in TEXTS]
    ).withColumn("original", F.col("text"))
    pseudonymized_df = pseudonymize(documents_df, KEY)
    assert pseudonymized_df.columns == [*documents_df.columns, "pseudonyms"]
    comparison_columns = {
        "back": restore_text(F.col("text"), KEY),
        "other_key": pseudonymize_text(F.col("original"), "another key"),
    }
    rows = pseudonymized_df.withColumns(comparison_columns).collect()
    assert len(rows) == len(TEXTS)
    return {row.original: row for row in rows}


def extract_digits(text):
    return re.sub(r"\D", "", text)


def test_replaces_valid_pii_and_preserves_format(results):
    def to_format_mask(text):
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))

    for pii_type, values in VALID_PII.items():
        for row in map(results.get, values):
            assert row.pseudonyms == [(pii_type, row.text)]
            assert len({row.original, row.text, row.other_key}) == 3
            assert "February" in row.original or to_format_mask(
                row.text
            ) == to_format_mask(row.original)


def test_card_and_iban_pseudonyms_have_valid_checksums(results):
    for card in VALID_PII["card"]:
        luhn_terms = [
            int(digit) * (1 + position % 2)
            for position, digit in enumerate(
                reversed(extract_digits(results[card].text))
            )
        ]
        assert sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
    for iban in (results[iban].text.replace(" ", "") for iban in VALID_PII["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_pseudonyms_are_consistent_across_formats(results):
    assert (
        len({extract_digits(results[card].text) for card in VALID_PII["card"][:3]}) == 1
    )
    assert (
        len(
            {
                extract_digits(results[phone].text)[-10:]
                for phone in VALID_PII["phone"][:4]
            }
        )
        == 1
    )
    assert (
        len({extract_digits(results[iban].text) for iban in VALID_PII["iban"][:2]}) == 1
    )
    assert len({results[email].text.lower() for email in VALID_PII["email"]}) == 1
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
    assert (
        len(
            set(
                map(
                    datetime.datetime.strptime,
                    (results[date].text for date in VALID_PII["date"]),
                    date_formats,
                )
            )
        )
        == 1
    )
    assert [entry.pseudonym for entry in results[LONG_TEXT].pseudonyms] == [
        results[v].text for v in [*PII_VALUES, "1984-02-29"]
    ]
    assert len(results[TEXTS[-1]].pseudonyms) == 3


def test_detects_pii_overlapping_an_invalid_match(results):
    card = results["4111 1111 1111 1111"].text
    assert results["order 2024 4111 1111 1111 1111"].text == f"order 2024 {card}"
    assert results["XY12 4111 1111 1111 1111"].text == f"XY12 {card}"
    assert results[PII_WITH_ADJACENT_NUMBERS[-1]].text == f"{card} {card}"
    assert not any(
        "1111 1111" in results[text].text for text in PII_WITH_ADJACENT_NUMBERS
    )
    assert re.fullmatch(
        r"BE\d\d(?! 5390)( \d{4}){3} 100 euros",
        results["BE68 5390 0754 7034 100 euros"].text,
    )


def test_pseudonymizes_short_dates_and_non_ascii_emails(results):
    assert all(
        results[text].pseudonyms == [("date", results[text].text)] != [("date", text)]
        for text in DATES
    )
    date_formats = ["%d/%m/%Y", "%m/%d/%Y", "%b %d, %Y", "%d %b %Y"]
    assert (
        len(
            set(
                map(
                    datetime.datetime.strptime,
                    (results[date].text for date in DATES),
                    date_formats,
                )
            )
        )
        == 1
    )
    assert all(
        len(results[text].pseudonyms) == len(DAYS) for text in DATE_SEQUENCE_TEXTS
    )
    for email in EMAIL_ADDRESSES:
        original_parts, pseudonym_parts = (
            re.split("[.@]", text, maxsplit=2) for text in (email, results[email].text)
        )
        assert [
            original[:3] == pseudonym[:3]
            for original, pseudonym in zip(original_parts, pseudonym_parts)
        ] == [False, False, True]
        assert list(map(len, original_parts)) == list(map(len, pseudonym_parts))


def test_pseudonyms_match_reference_feistel_network(results):
    def feistel_encrypt(pii_type, tweak, values, domains):
        key = hmac.new(KEY.encode(), pii_type.encode(), "sha256").hexdigest()
        for round_index in range(10):
            for i in range(round_index % 2, len(values), 2):
                message = "|".join(
                    map(
                        str,
                        [key, tweak, round_index, i, *values[1 - round_index % 2 :: 2]],
                    )
                )
                shift = int(hashlib.sha256(message.encode()).hexdigest()[:14], 16)
                values[i] = domains[i][
                    (domains[i].index(values[i]) + shift) % len(domains[i])
                ]
        return values

    for address in VALID_PII["ip_address"] + IP_ADDRESSES:
        domains = [
            (range(10), range(10, 100), range(100, 256))[len(octet) - 1]
            for octet in address.split(".")
        ]
        octets = feistel_encrypt(
            "ip_address", "", list(map(int, address.split("."))), domains
        )
        assert results[address].text == ".".join(map(str, octets))
    phone_digits = feistel_encrypt(
        "phone",
        "",
        [2, 1, 2, 5, 5, 5, 0, 1, 4, 2],
        [range(2 * (i in (0, 3)), 10) for i in range(10)],
    )
    assert extract_digits(results["212-555-0142"].text) == "".join(
        map(str, phone_digits)
    )
    local_part = feistel_encrypt(
        "email",
        "example.com",
        list(b"patdoe42"),
        [range(97, 123)] * 6 + [range(48, 58)] * 2,
    )
    assert results[
        "pat.doe42@example.com"
    ].text == "{}{}{}.{}{}{}{}{}@example.com".format(*map(chr, local_part))


def test_query_plan_does_not_expose_key(spark):
    assert (
        KEY
        not in pseudonymize(make_documents_df(spark, []), KEY)
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )


def test_text_without_valid_pii_is_unchanged(results):
    assert all(
        (results[text].text, results[text].pseudonyms) == (text, [])
        for text in INVALID_PII + EDGE_CASE_TEXTS
    )


def test_pseudonymization_is_reversible_with_key(results):
    assert all(row.back == row.original for row in results.values())
    assert len({results[address].text for address in IP_ADDRESSES}) == len(IP_ADDRESSES)


def test_query_replaces_emails_and_phones_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    def collect_emails_and_phones(documents_df):
        return {
            match
            for row in documents_df.collect()
            for match in re.findall(r"\S+@\S+|\+1 \S+ \S+", row.text)
        }

    pseudonymized_df = queries.pseudonymized_documents(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(pseudonymized_df))
    assert (
        original_pii := collect_emails_and_phones(
            queries.read_corpus_table(spark, sample_dir, "documents")
        )
    )
    assert not original_pii & collect_emails_and_phones(pseudonymized_df)


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize(make_documents_df(spark, []), KEY).collect() == []
