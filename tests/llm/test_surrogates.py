# All names, addresses and numbers in this file are synthetic test data.

import re

import pyarrow.parquet as pq
import pytest

from cartlake.llm import queries
from cartlake.llm.personal_data import GIVEN_NAMES
from cartlake.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    collect_sorted_rows,
    with_conflicting_columns,
)

PII_SAMPLES = {
    "email": "Kim.Roe7@mail.example.com",
    "same email": "kim.roe7@MAIL.example.com",
    "cyrillic email": "почта@пример.рф",
    "phone": "+1 (202) 555-0143",
    "same phone": "202.555.0143",
    "foreign phone": "+49 30 5550 1234",
    "card": "4000 1234 5678 9017",
    "same card": "4000123456789017",
    "iban": "DE00 1234 5678 9012 3456 78",
    "ssn": "000-12-3456",
    "ipv4": "192.0.2.17",
    "ipv6": "2001:db8::8a2e:370",
    "woman": "Maria Quillon left, and Quillon came back.",
    "same woman": "Ask Dr. Quillon.",
    "man": "Иван Лесков",
    "unlisted woman": "Госпожа Лескова",
    "neighbours": "+1 (202) 555-0143 192.0.2.17 4000123456789017",
    "many": "é 192.0.2.17, " * 3_000,
}
NON_PII_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Version 2.0.1 of 2026-10-05 at 12:30:45 costs 1,299.00",
    "1.2.3.4.5 and 999.1.1.1",
    "Order 4000123456789010 has no valid check digit",
    "Quillon Bay",
]


def get_format_mask(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


def passes_luhn_check(number):
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@pytest.fixture(scope="module")
def replaced(spark):
    texts = [
        *PII_SAMPLES.values(),
        *NON_PII_TEXTS,
        PII_SAMPLES["ssn"],
        PII_SAMPLES["ssn"],
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, ids=[*range(len(texts) - 2), None, None]),
        "replaced",
        "names",
        "edits",
    )
    return collect_sorted_rows(replace_personal_data(docs_df, "test key"))


@pytest.fixture(scope="module")
def new(replaced):
    return {name: row["text"] for name, row in zip(PII_SAMPLES, replaced)}


def test_replaces_identifiers_preserving_format(new):
    for name in PII_SAMPLES.keys() - {"woman", "man"}:
        assert new[name] != PII_SAMPLES[name] and get_format_mask(
            new[name]
        ) == get_format_mask(PII_SAMPLES[name]), name
    assert (
        new["phone"].startswith("+1 (")
        and new["foreign phone"].startswith("+49 ")
        and new["email"].endswith(".com")
    )
    assert re.fullmatch("[а-я]+@[а-я]+.рф", new["cyrillic email"])
    assert all(int(octet) < 256 for octet in new["ipv4"].split(".")) and re.fullmatch(
        "[0-9a-f:]+", new["ipv6"]
    )


def test_check_digits_are_valid(new):
    assert passes_luhn_check(new["same card"])
    iban = new["iban"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_surrogates_are_consistent_across_formats_and_documents(new):
    assert (
        new["email"].lower() == new["same email"].lower()
        and new["card"].replace(" ", "") == new["same card"]
    )
    assert re.sub(r"\D", "", new["phone"]) == "1" + re.sub(r"\D", "", new["same phone"])
    assert new["neighbours"] == f"{new['phone']} {new['ipv4']} {new['same card']}"
    assert new["many"] == f"é {new['ipv4']}, " * 3_000


def test_name_surrogates_preserve_gender_script_and_coreference(new):
    given_name, family_name = new["woman"].split()[:2]
    assert (
        given_name in set(GIVEN_NAMES["latin", "female"]) - {"Maria"}
        and family_name != "Quillon"
    )
    assert (
        new["woman"] == f"{given_name} {family_name} left, and {family_name} came back."
        and new["same woman"] == f"Ask Dr. {family_name}."
    )
    given_name, family_name = new["man"].split()
    assert given_name in set(GIVEN_NAMES["cyrillic", "male"]) - {
        "Иван"
    } and re.fullmatch("[А-Я][а-я]{3}ов", family_name)
    assert re.fullmatch("Госпожа [А-Я][а-я]{3}ова", new["unlisted woman"])


def test_preserves_non_pii_data_and_handles_edge_cases(spark, replaced, new):
    remaining_rows = replaced[len(PII_SAMPLES) :]
    assert [row["text"] for row in remaining_rows] == [
        *NON_PII_TEXTS,
        new["ssn"],
        new["ssn"],
    ]
    assert [row["replaced"] for row in remaining_rows] == [[]] * len(NON_PII_TEXTS) + [
        ["ssn"]
    ] * 2
    assert (
        {row["kind"] for row in remaining_rows}
        == {row["edits"] for row in remaining_rows}
        == {"extra"}
    )
    assert (
        replace_personal_data(create_documents_df(spark, []), "test key").collect()
        == []
    )


def test_surrogates_are_deterministic_per_key(spark, new):
    docs_df = create_documents_df(spark, [PII_SAMPLES["email"]])
    assert replace_personal_data(docs_df, "test key").first().text == new["email"]
    assert replace_personal_data(docs_df, "other key").first().text != new["email"]


def test_surrogates_stay_unique_when_format_space_is_exhausted(spark):
    emails = [
        f"{letter}@{host}.example" for letter in "bcdfghjklmnprstvwz" for host in "aei"
    ]
    entities_df = spark.createDataFrame(
        [("email", email) for email in emails * 2], "kind string, value string"
    )
    surrogates = [
        row.surrogate for row in assign_surrogates(entities_df, "test key").collect()
    ]
    assert len(surrogates) == len(set(surrogates) - set(emails)) == len(emails)


def test_replaces_only_pii_in_corpus(spark, corpus):
    result_df = queries.surrogate_texts(spark, corpus)
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|\b\d{16}(?!\d)"
    )
    texts = (
        pq.read_table(f"{corpus}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = collect_sorted_rows(result_df)
    assert [pii_pattern.split(row["text"]) for row in rows] == [
        pii_pattern.split(text) for text in texts
    ]
    matches_before = set(pii_pattern.findall(" ".join(texts)))
    matches_after = set(pii_pattern.findall(" ".join(row["text"] for row in rows)))
    assert len(matches_before) == len(matches_after) > 50
    assert matches_before & matches_after == {
        value
        for value in matches_before
        if value.isdigit() and not passes_luhn_check(value)
    }
