"""Column expressions that generate PII surrogates, preserving each entity's type, format, script and gender."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    initcap,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    repeat,
    sha2,
    split,
    split_part,
    substr,
    substring_index,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tellerlake.llm import entities
from tellerlake.llm.entities import (
    FEMALE,
    GIVEN_NAMES,
    MALE,
    characters,
    iban_remainder,
    luhn_remainder,
)
from tellerlake.llm.rows import let

# Maps each character class to an inclusive range of replacement characters. The first matching class applies.
ALPHABETS = {
    r"\p{N}": "09",
    r"[\p{IsCyrillic}&&\p{L}]": "ая",
    r"[\p{IsGreek}&&\p{L}]": "αρ",
    r"[\p{IsArmenian}&&\p{L}]": "աֆ",
    r"[\p{IsHebrew}&&\p{L}]": "את",
    r"[\p{IsArabic}&&\p{L}]": "اغ",
    r"[\p{IsDevanagari}&&\p{L}]": "कन",
    r"\p{IsHiragana}": "あん",
    r"\p{IsKatakana}": "アン",
    r"\p{IsHan}": "一龥",
    r"\p{IsHangul}": "가힣",
    r"\p{Lu}": "AZ",
    r"\p{L}": "az",
}
HEX_ALPHABETS = {"[0-9]": "09", "[A-F]": "AF", "[a-f]": "af"}

# Components of synthetic names, by script: consonants, vowels and given-name suffixes.
NAME_PHONEMES = {
    "Latin": ("bdfghklmnprstv", "aeiou", {FEMALE: "ina", MALE: "o"}),
    "Cyrillic": ("бвгдзклмнпрстф", "аеиоу", {FEMALE: "ина", MALE: "ий"}),
    "Greek": ("βγδζθκλμνπρτφχ", "αειου", {FEMALE: "ία", MALE: "ιος"}),
}
# Surname suffixes that indicate gender and are therefore preserved.
SURNAME_ENDINGS = (
    "ова ева ина ская ов ев ин ский ου ος ης ας ová ska ski dóttir".split()
)


def hmac_seed(key: bytes, message: Column) -> Column:
    """Return the hex HMAC-SHA256 of ``message``, which reveals nothing about the message without the key."""
    padded_key = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def generate_surrogate(
    entity_type: Column,
    entity: Column,
    role: Column,
    seed: Column,
    collision_rounds: int,
) -> Column:
    """Generate a surrogate that resembles ``entity``, deterministically from ``seed``.

    ``collision_rounds`` counts the rounds in which every candidate was already in use. As it rises, synthetic names
    replace dictionary names and values get longer, so an unused value is found even if the corpus exhausts the format.
    """
    padded = concat(repeat(entity.substr(1, 1), collision_rounds // 2), entity)
    return (
        when(
            entity_type == entities.PERSON.name,
            _generate_name(padded, role, seed, collision_rounds),
        )
        .when(entity_type == entities.EMAIL.name, _generate_email(padded, seed))
        .when(
            entity_type == entities.IP_ADDRESS.name,
            _generate_ip_address(entity, seed, keep_widths=collision_rounds < 2),
        )
        .when(entity_type == entities.CARD.name, _generate_card_number(entity, seed))
        .when(entity_type == entities.IBAN.name, _generate_iban(entity, seed))
        .when(
            entity_type.isin(entities.PHONE.name, entities.NATIONAL_ID.name),
            _generate_number(padded, seed),
        )
        .when(
            entity.rlike("^[0-9A-Fa-f:-]+$"),
            _randomize_characters(padded, seed, HEX_ALPHABETS),
        )
        .otherwise(_randomize_characters(padded, seed))
    )


def match_formatting(original: Column, entity_type: Column, entity: Column) -> Column:
    """Format ``entity`` with the separators and letter case of ``original``."""

    def match_case(old: Column, new: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    with_separators = zip_with(
        split(original, "[A-Z0-9]"),
        characters(entity),
        lambda sep, char: concat_ws("", sep, char),
    )
    return (
        when(
            entity_type.isin(entities.ENTITY_TYPES_WITH_SEPARATORS),
            array_join(with_separators, ""),
        )
        .when(entity_type == entities.SECRET.name, entity)
        .when(
            (original == upper(original)) & (original != lower(original)), upper(entity)
        )
        .when(entity_type == entities.PERSON.name, initcap(entity))
        .otherwise(
            array_join(
                zip_with(characters(original), characters(entity), match_case), ""
            )
        )
    )


def _seeded_randint(
    seed: Column, position: Column | int, num_choices: Column | int
) -> Column:
    return pmod(xxhash64(seed, lit(position)), lit(num_choices)).cast("int")


def _randomize_characters(
    template: Column, seed: Column, alphabets: dict[str, str] = ALPHABETS
) -> Column:
    """Replace each letter and digit with a pseudorandom character from the same alphabet."""

    def replace(character: Column, position: Column) -> Column:
        ranges = [
            when(character.rlike(pattern), lit([*map(ord, bounds)]))
            for pattern, bounds in alphabets.items()
        ]
        code_point = let(
            coalesce(*ranges),
            lambda bounds: bounds[0]
            + _seeded_randint(seed, position, bounds[1] - bounds[0] + 1),
        )
        return coalesce(
            decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE"), character
        )

    return array_join(transform(characters(template), replace), "")


def _randomize_suffix(template: Column, seed: Column, prefix_length: int) -> Column:
    return _randomize_characters(
        substr(template, lit(prefix_length + 1)), seed, {"[0-9]": "09", "[A-Z]": "AZ"}
    )


def _generate_email(address: Column, seed: Column) -> Column:
    """Randomize an email address, preserving the top-level domain."""
    return concat(
        _randomize_characters(regexp_extract(address, r"^.*\.", 0), seed),
        substring_index(address, ".", -1),
    )


def _generate_number(digits: Column, seed: Column) -> Column:
    """Randomize a phone number or national ID, keeping a leading zero or else choosing a valid first digit (2-8)."""
    first_digit = when(digits.startswith("0"), 0).otherwise(
        2 + _seeded_randint(seed, -1, 7)
    )
    return concat(first_digit.cast("string"), _randomize_suffix(digits, seed, 1))


def _generate_ip_address(address: Column, seed: Column, keep_widths: bool) -> Column:
    def replace(octet: Column, position: Column) -> Column:
        min_value, num_choices = (
            lit(by_width)[length(octet) - 1]
            for by_width in ([1, 10, 100], [9, 90, 155])
        )
        return (
            min_value + _seeded_randint(seed, position, num_choices)
            if keep_widths
            else _seeded_randint(seed, position, 256)
        ).cast("string")

    return array_join(transform(split(address, r"\."), replace), ".")


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with a valid Luhn check digit, preserving the first digit (the card network)."""
    payload = concat(number.substr(1, 1), _randomize_suffix(number, seed, 2))
    return let(
        payload,
        lambda digits: concat(
            digits, pmod(-luhn_remainder(concat(digits, lit("0"))), 10).cast("string")
        ),
    )


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with valid check digits, preserving the country code."""

    def build_iban(bban: Column) -> Column:
        check_digits = 98 - iban_remainder(concat(iban.substr(1, 2), lit("00"), bban))
        return concat(
            iban.substr(1, 2), lpad(check_digits.cast("string"), 2, "0"), bban
        )

    return let(_randomize_suffix(iban, seed, 4), build_iban)


def _generate_name(
    word: Column, role: Column, seed: Column, collision_rounds: int
) -> Column:
    """Generate a dictionary or synthetic name of the same script and gender. Unsupported scripts get random letters."""

    def pick_letter(letters: Column, position: Column) -> Column:
        return letters.substr(
            _seeded_randint(seed, position, length(letters)) + 1, lit(1)
        )

    branches = []
    surname_ending = regexp_extract(word, f"(?:{'|'.join(SURNAME_ENDINGS)})$", 0)
    for script, (consonants, vowels, endings) in NAME_PHONEMES.items():
        in_script = word.rlike(rf"^\p{{Is{script}}}")
        stem = array_join(
            transform(
                lit([consonants, vowels] * (2 + collision_rounds // 2) + [consonants]),
                pick_letter,
            ),
            "",
        )
        for gender, ending in endings.items():
            known_names = GIVEN_NAMES[script, gender]
            sampled_name = split_part(
                lit(" ".join(known_names).lower()),
                lit(" "),
                _seeded_randint(seed, -1, len(known_names)) + 1,
            )
            given_name = concat(stem, lit(ending)) if collision_rounds else sampled_name
            branches.append(when(in_script & (role == gender), given_name))
        branches.append(when(in_script, concat(stem, surname_ending)))
    return coalesce(*branches, _randomize_characters(word, seed))
