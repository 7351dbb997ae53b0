"""Test that pseudonymization is format-preserving, consistent across documents and reversible.

All addresses, numbers, keys and passwords in this module are synthetic.
"""

import re
from datetime import date, datetime
from ipaddress import ip_address

import pytest

from corate.llm import queries
from corate.llm.feistel import Permutation
from corate.llm.pseudonyms import pseudonymize
from tests.helpers import assert_same_rows, new_session
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    edge_case_texts,
    generate_text,
    read_columns,
    make_texts_df,
)

SECRET = b"made up for the test"
PII_VALUES = {
    "Jo.Doe42@mail7.example.com": "email",
    "jo.doe42@mail7.example.com": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "123-45-6789": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "1980-03-05": "date",
    "05.03.1980": "date",
    "03/05/1980": "date",
    "25/12/1980": "date",
    "Mar 05, 1980": "date",
    "AKIA" + "MADEUPFORTESTS27": "api_key",
    'token = "00ff00ff00ff': "credential",
    "password=made-up-4-tests": "credential",
}
NON_PII_TEXT = (
    "4111111111111112 DE00370400440532013000 000-45-6789 256.1.1.1 1.2.3.4.5 1980-02-30 "
    "1750-01-01 version 2.0 x4111111111111111 a@b the secret: nothing 12:30:45 3.14159265358979"
)


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def rows():
    pii_rows = [(100 + n, f"Ünï 😀 ({value} and") for n, value in enumerate(PII_VALUES)]
    long_text = f"{generate_text(1, 30_000)} {'x-' * 50_000} {' and '.join(PII_VALUES)}"
    return pii_rows + edge_case_texts() + [(200, NON_PII_TEXT), (201, long_text)]


@pytest.fixture(scope="module")
def result(spark, rows):
    return pseudonymize(make_texts_df(spark, rows), SECRET).collect()


@pytest.fixture(scope="module")
def pseudonyms(result):
    pseudonym_by_value = {}
    for row in result:
        if row.doc_id in range(100, 200):
            (span,) = row.pseudonyms
            value = list(PII_VALUES)[row.doc_id - 100]
            assert span.kind == PII_VALUES[value]
            pseudonym_by_value[value] = row.text[span.start : span.start + span.length]
            assert row.text == f"Ünï 😀 ({pseudonym_by_value[value]} and"
    return pseudonym_by_value


@pytest.mark.parametrize("size", [2, 3, 10, 97, 256])
def test_permutation_is_a_single_reversible_cycle(size):
    def permute(value, step):
        return Permutation(SECRET, step).apply("test", [value], [range(size)])[0]

    cycle = [0]
    for _ in range(size):
        cycle.append(permute(cycle[-1], 1))
        assert permute(cycle[-1], -1) == cycle[-2]
    assert sorted(cycle[1:]) == list(range(size))


def test_changes_values_and_preserves_formats(pseudonyms):
    assert all(
        new != old and shape(new) == shape(old) for old, new in pseudonyms.items()
    )
    assert pseudonyms.keys() == PII_VALUES.keys()
    card = [int(digit) for digit in pseudonyms["4111111111111111"]]
    assert (
        sum(card[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in card[::2])
    ) % 10 == 0
    iban = extract_digits(pseudonyms["DE89 3704 0044 0532 0130 00"])
    assert int(f"{iban[2:]}1314{iban[:2]}") % 97 == 1
    assert [
        ip_address(pseudonyms[v]).version for v in PII_VALUES if "ipv" in PII_VALUES[v]
    ] == [4, 6]


def test_pseudonyms_are_consistent_across_documents_and_formats(pseudonyms, result):
    (long_text,) = [row.text for row in result if row.doc_id == 201]
    assert long_text.endswith(" and ".join(pseudonyms[value] for value in PII_VALUES))
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"])[1:] == extract_digits(
        pseudonyms["202.555.0143"]
    )
    assert len({pseudonyms[value].lower() for value in PII_VALUES if "@" in value}) == 1
    formats = {
        "05.03.1980": "%d.%m.%Y",
        "03/05/1980": "%m/%d/%Y",
        "Mar 05, 1980": "%b %d, %Y",
    }
    dates = {
        datetime.strptime(pseudonyms[value], fmt).date()
        for value, fmt in formats.items()
    }
    assert dates == {date.fromisoformat(pseudonyms["1980-03-05"])}


def test_preserves_non_pii_text_edge_cases_and_other_columns(result):
    unchanged_rows = [(row.doc_id, row.text) for row in result if row.pseudonyms == []]
    assert_same_rows(unchanged_rows, edge_case_texts() + [(200, NON_PII_TEXT)])
    assert all(row[name] == name for row in result for name in CONFLICTING_COLUMNS)


def test_reversal_requires_the_same_secret(spark, rows):
    pseudonymized_df = pseudonymize(make_texts_df(spark, rows), SECRET)
    assert_same_rows(
        pseudonymize(pseudonymized_df, SECRET, reverse=True).select("doc_id", "text"),
        rows,
    )
    wrong_secret_text = (
        pseudonymize(pseudonymized_df.where("doc_id = 201"), b"another", reverse=True)
        .first()
        .text
    )
    assert not any(value in wrong_secret_text for value in PII_VALUES)


def test_pii_kind_selection_and_empty_input(spark):
    row = pseudonymize(
        make_texts_df(spark, [(1, "3 May 1980 192.0.2.17")]), SECRET, ["date"]
    ).first()
    assert datetime.strptime(row.text, "%d %b %Y 192.0.2.17") != datetime(1980, 5, 3)
    assert pseudonymize(make_texts_df(spark, []), SECRET).count() == 0
    with pytest.raises(ValueError, match="kinds"):
        pseudonymize(make_texts_df(spark, []), SECRET, ["name"])


def test_pseudonymized_texts_replaces_pii_and_preserves_other_text(
    spark, medium_tables
):
    session = new_session(spark, {queries.SECRET_SETTING: SECRET.decode()})
    original_texts = dict(read_columns(medium_tables, "documents", "doc_id", "text"))
    rows = queries.pseudonymized_texts(session, medium_tables).collect()
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|AKIA\w{16}"
    )
    assert sum(row.n_replaced for row in rows) > 20
    for row in rows:
        original = original_texts[row.doc_id]
        assert not any(value in row.text for value in pii_pattern.findall(original))
        span_positions = {
            span.start + i for span in row.pseudonyms for i in range(span.length)
        }
        aligned_chars = enumerate(zip(original, row.text, strict=True))
        assert {i for i, (old, new) in aligned_chars if old != new} <= span_positions
