"""Test that PII surrogates preserve the original format and map one-to-one to entities.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import hmac
import re
import unicodedata

import pytest
from pyspark.sql.functions import size

from tellerlake.llm.entities import FEMALE, GIVEN_NAMES, MALE
from tellerlake.llm.stand_ins import NAME_PHONEMES, hmac_seed
from tellerlake.llm.surrogates import replace_personal_data
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    edge_case_rows,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, evaluate, physical_plan

KEY = b"a key made up for the tests"

FORMATS = {
    "Jo.Doe81@mail7.example.com": (
        "email",
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\d\d@[a-z]{4}\d\.[a-z]{7}\.com",
    ),
    "иван@пример.рф": ("email", r"[а-я]{4}@[а-я]{6}\.рф"),
    "测试@example.org": ("email", r"[一-龥]{2}@[a-z]{7}\.org"),
    "+1 (202) 555-0143": ("phone", r"\+1 \([2-9]\d\d\) \d{3}-\d{4}"),
    "202.555.0143": ("phone", r"\d{3}\.\d{3}\.\d{4}"),
    "+44 20 7946 0958": ("phone", r"\+44 \d\d \d{4} \d{4}"),
    "4111111111111111": ("card", r"4\d{15}"),
    "4111-1111-1111-1111": ("card", r"4\d{3}(-\d{4}){3}"),
    "DE89 3704 0044 0532 0130 00": ("iban", r"DE\d\d( \d{4}){4} \d\d"),
    "GB82WEST12345698765432": ("iban", r"GB\d\d[A-Z]{4}\d{14}"),
    "987-65-4320": ("national_id", r"\d{3}-\d\d-\d{4}"),
    "192.0.2.17": ("ip_address", r"[12]\d\d\.\d\.\d\.\d\d"),
    "2001:db8::8a2e:7334": ("device_address", r"\d{4}:[a-f]{2}\d::[\da-f]{4}:\d{4}"),
    "00:1B:44:11:3A:B7": ("device_address", r"([\dA-F]{2}:){5}[\dA-F]{2}"),
    'token = "00c0ffee00c0ffee00"': ("secret", r'token = "[\da-f]{18}"'),
    "db_PASSWORD=madeUp4Test": (
        "secret",
        r"db_PASSWORD=[a-z]{4}[A-Z][a-z]\d[A-Z][a-z]{3}",
    ),
    "AKIA" + "MADEUPFORTESTS00": ("secret", r"AKIA[A-Z]{14}\d\d"),
    "Mrs. Xylia McTest": ("person", r"Mrs\. [A-Z]\w+ [A-Z][a-z]+"),
    "Ольга Петрова": ("person", r"[А-Я][а-я]+ [А-Я][а-я]+ова"),
    "Иван Петров": ("person", r"[А-Я][а-я]+ [А-Я][а-я]+ов"),
    "Νικόλαος Παππάς": ("person", r"[Α-Ω][ά-ώ]+ [Α-Ω][ά-ώ]+"),
}
TEXT_WITH_NAMES = "Anna Miller met Dr. John Brown. Ms. Miller thanked Brown, and MILLER left Millers Hall with Anna."
TEXT_WITHOUT_PII = "Order 4111111111111112 of version 1.2.3.4.5 came 2024-01-15 at 10:30:59; the token: expired. Big Red Barn."


def pseudonymize_texts(spark, values, key=KEY) -> list[str]:
    return [
        row[1]
        for row in sorted(replace_personal_data(texts(spark, values), key).collect())
    ]


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def has_gender(name: str, gender: str) -> bool:
    script = unicodedata.name(name[0]).split()[0].title()
    return name in GIVEN_NAMES[script, gender] or name.endswith(
        NAME_PHONEMES[script][2][gender]
    )


@pytest.fixture(scope="module")
def results(spark) -> dict[str, tuple]:
    values = [*FORMATS, TEXT_WITH_NAMES, TEXT_WITHOUT_PII, "; ".join(FORMATS) + "!"]
    rows = replace_personal_data(texts(spark, values), KEY).collect()
    return {
        values[row.doc_id]: (row.text, [surrogate.kind for surrogate in row.surrogates])
        for row in rows
    }


@pytest.mark.parametrize("mention", FORMATS)
def test_surrogate_preserves_entity_type_and_format(results, mention):
    expected_type, pattern = FORMATS[mention]
    text, entity_types = results[mention]
    assert (
        entity_types == [expected_type]
        and re.fullmatch(pattern, text)
        and text != mention
    )


def test_check_digits_are_valid(results):
    card_digits = [int(digit) for digit in reversed(results["4111111111111111"][0])]
    assert (
        sum(card_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[1::2])
    ) % 10 == 0
    iban = results["GB82WEST12345698765432"][0]
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_surrogates_are_consistent_across_formats_and_documents(results):
    assert (
        extract_digits(results["4111-1111-1111-1111"][0])
        == results["4111111111111111"][0]
    )
    assert extract_digits(results["+1 (202) 555-0143"][0])[1:] == extract_digits(
        results["202.555.0143"][0]
    )
    assert (
        results["; ".join(FORMATS) + "!"][0]
        == "; ".join(results[mention][0] for mention in FORMATS) + "!"
    )


def test_name_surrogates_preserve_gender_and_coreference(results):
    pattern = r"(\w+) (\w+) met Dr\. (\w+) (\w+)\. Ms\. \2 thanked \4, and (\w+) left Millers Hall with \1\."
    female_name, female_surname, male_name, male_surname, uppercase_surname = (
        re.fullmatch(pattern, results[TEXT_WITH_NAMES][0]).groups()
    )
    assert (
        uppercase_surname == female_surname.upper()
        and has_gender(female_name, FEMALE)
        and has_gender(male_name, MALE)
    )
    assert (
        len(
            {female_name, female_surname, male_name, male_surname}
            - {"Anna", "Miller", "John", "Brown"}
        )
        == 4
    )
    assert has_gender(results["Mrs. Xylia McTest"][0].split()[1], FEMALE)
    assert has_gender(results["Ольга Петрова"][0].split()[0], FEMALE)
    assert has_gender(results["Иван Петров"][0].split()[0], MALE)


def test_detects_mentions_in_scripts_without_spaces(spark, results):
    mentions = (
        "202.555.0143",
        "Jo.Doe81@mail7.example.com",
        "4111111111111111",
        "192.0.2.17",
    )
    template = "请拨打{}或写信给{}。カードは{}です 주소는 {}입니다"
    expected = template.format(*[results[mention][0] for mention in mentions])
    assert pseudonymize_texts(spark, [template.format(*mentions), "字" * 200_000]) == [
        expected,
        "字" * 200_000,
    ]


def test_api_key_has_same_surrogate_with_and_without_label(spark):
    api_key = "ghp_" + "madeUp4TheseTests"
    unlabelled, labelled = pseudonymize_texts(spark, [api_key, f"api_key = {api_key}"])
    assert unlabelled != api_key and labelled == f"api_key = {unlabelled}"


def test_text_resembling_pii_is_unchanged(results):
    assert results[TEXT_WITHOUT_PII] == (TEXT_WITHOUT_PII, [])


def test_surrogates_do_not_collide_when_value_space_is_exhausted(spark):
    addresses = [
        ".".join(str(number)) for number in range(1111, 6000) if "0" not in str(number)
    ]
    names = [f"{name} Testman" for name in GIVEN_NAMES["Latin", FEMALE]]
    pseudonymized = pseudonymize_texts(spark, [" ".join(addresses), *names])
    new_addresses = set(pseudonymized[0].split())
    new_names = {name.split()[0] for name in pseudonymized[1:]}
    assert len(new_addresses - set(addresses)) == len(addresses)
    assert len(new_names - set(GIVEN_NAMES["Latin", FEMALE])) == len(names)
    assert all(has_gender(name, FEMALE) for name in new_names)


def test_surrogates_are_deterministic_per_hmac_key(spark, results):
    card = "4111111111111111"
    assert (
        pseudonymize_texts(spark, [card])
        == [results[card][0]]
        != pseudonymize_texts(spark, [card], b"another key")
    )
    for key in (KEY, 100 * KEY):
        seeds = evaluate(
            spark, lambda message: hmac_seed(key, message), "string", ["ü"]
        )
        assert seeds == [hmac.new(key, "ü".encode(), "sha256").hexdigest()]


def test_handles_edge_case_rows_without_python_udfs(spark):
    long_text = generate_text("long", 100_000)
    pii_rows = [(None, "call 202-555-0199")] * 3 + [(1, f"{long_text} 202-555-0199")]
    documents_df = with_conflicting_columns(
        create_corpus_df(spark, edge_case_rows() + pii_rows)
    )
    result_df = replace_personal_data(documents_df)
    assert result_df.columns == [*documents_df.columns, "surrogates"]
    unchanged_df = result_df.where(size("surrogates") == 0).drop("surrogates")
    assert_same_rows(
        unchanged_df,
        with_conflicting_columns(create_corpus_df(spark, edge_case_rows())),
    )
    changed_rows = result_df.where(size("surrogates") > 0).collect()
    surrogate_phone = changed_rows[0].surrogates[0].wording
    assert sorted(row.text for row in changed_rows) == sorted(
        [f"call {surrogate_phone}"] * 3 + [f"{long_text} {surrogate_phone}"]
    )
    assert {row[5:-1] for row in changed_rows} == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize_texts(spark, []) == []
