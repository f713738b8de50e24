"""Detect PII and credentials using regular expressions, check digits and a short list of given names.

A *mention* is a span of text. It may start with a non-sensitive *prefix*, such as a title, a country code or
``password=``. An *entity* is the value that the remainder denotes, regardless of spacing or capitalisation.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    concat,
    conv,
    flatten,
    initcap,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
)

from tellerlake.llm.rows import let

FEMALE = "female"
MALE = "male"
SURNAME = "surname"

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    ("Latin", FEMALE): (
        "Alice Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Fatima Isabel Jane Jennifer "
        "Jessica Julia Katrin Laura Linda Lucía Maria María Marie Mary Monika Olivia Priya Sarah Sofia Sophie Susan"
    ).split(),
    ("Latin", MALE): (
        "Ahmed Andreas Antonio Bob Carlos Charles Daniel David Diego François George Hans Jacques James Javier "
        "John José Joseph Juan Jürgen Klaus Louis Luis Michael Miguel Paul Peter Pierre Richard Robert Thomas William"
    ).split(),
    (
        "Cyrillic",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", FEMALE): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        MALE,
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Honorifics, by implied gender.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Mme Madame Mlle Sra Señora Srta Госпожа Κυρία".split(),
    MALE: "Mr Sir Herr Herrn Monsieur Sr Señor Господин Κύριος".split(),
    None: "Dr Prof".split(),
}

# Thai, Lao, kana, Han and Hangul. In these scripts, words can adjoin a number or an address without a space.
_UNSPACED_SCRIPT_RANGES = r"฀-໿぀-ヿ㐀-鿿가-힯"
_SPACED_SCRIPT_CHAR = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"
# Combined character classes are slow, so rule out mid-word positions and lowercase words in a sentence first.
_START_BOUNDARY = rf"(?<!\p{{Ll}})(?!\p{{Ll}}*+[,.]? \p{{L}})(?<!{_SPACED_SCRIPT_CHAR})"
_END_BOUNDARY = f"(?!{_SPACED_SCRIPT_CHAR})"
_EMAIL_LOCAL_PART = rf"(?:{_SPACED_SCRIPT_CHAR}[{_SPACED_SCRIPT_CHAR}._%+-]{{0,63}}+|(?<![{_UNSPACED_SCRIPT_RANGES}])[{_UNSPACED_SCRIPT_RANGES}])[{_UNSPACED_SCRIPT_RANGES}]{{0,63}}+"
_TOP_LEVEL_DOMAIN = rf"(?:[\p{{L}}&&[^{_UNSPACED_SCRIPT_RANGES}]]{{2,24}}|[{_UNSPACED_SCRIPT_RANGES}]{{2,24}})"
_NAME_WORD = r"(?:[OD]['’])?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_GIVEN_NAME_PATTERN = (
    "(?:" + "|".join(name for names in GIVEN_NAMES.values() for name in names) + ")"
)
_TITLES_PATTERN = (
    "(?:(?:"
    + "|".join(title for titles in TITLES.values() for title in titles)
    + r")\.? ){1,3}"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
_SECRET_LABEL = r"""(?i:(?:api|access|secret)[_-]?key|secret|token|password|passwd)["']? {0,3}[:=] {0,3}["']?|Bearer """
# API key prefixes of some widely used services.
_KEY_PREFIX = rf"A[KS]IA(?=[A-Z0-9]{{16}}{_END_BOUNDARY})|gh[pousr]_|sk_live_|xox[abp]-"
# A labelled value must contain a digit; otherwise it is more likely an ordinary word.
_SECRET_PREFIX = (
    rf"(?:{_SECRET_LABEL})(?=[\w+/.-]{{0,511}}\d)(?:{_KEY_PREFIX})?|{_KEY_PREFIX}"
)
_COUNTRY_CODE = r"\+(?:\d{1,3}(?=[ .(-])|\d)"


@dataclass(frozen=True)
class EntityType:
    """An entity type, with regexes for a full mention (``pattern``) and its non-sensitive prefix (``lead``)."""

    name: str
    pattern: str
    lead: str = ""


EMAIL = EntityType(
    "email",
    rf"(?=[^ @]{{1,127}}+@){_EMAIL_LOCAL_PART}@(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}{_TOP_LEVEL_DOMAIN}",
)
SECRET = EntityType(
    "secret",
    rf"(?:{_SECRET_PREFIX})[A-Za-z0-9][\w+/.-]{{4,4094}}[A-Za-z0-9]",
    _SECRET_PREFIX,
)
DEVICE = EntityType(
    "device_address",
    rf"(?={_HEX}{{1,4}}+:)(?:(?:{_HEX}{{1,4}}:){{7}}{_HEX}{{1,4}}|(?:{_HEX}{{1,4}}:){{2,6}}(?::{_HEX}{{1,4}}){{1,5}}"
    rf"|(?:{_HEX}{{2}}:){{5}}{_HEX}{{2}})",
)
IP_ADDRESS = EntityType("ip_address", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)")
CARD = EntityType("card", r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}")
NATIONAL_ID = EntityType("national_id", r"\d{3}-\d{2}-\d{4}")
PHONE = EntityType(
    "phone",
    rf"(?:{_COUNTRY_CODE}[ .-]?)?(?:\(\d{{3}}\)[ .-]?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}"
    rf"|{_COUNTRY_CODE}(?: ?\(\d{{1,4}}\))?(?:[ -]?\d){{7,13}}",
    _COUNTRY_CODE,
)
IBAN = EntityType(
    "iban", r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: \d{4}){1,6}(?: \d{1,3})?)"
)
PERSON = EntityType(
    "person",
    rf"(?=\p{{L}}++\.? \p{{Lu}})(?:{_TITLES_PATTERN}{_NAME_WORD}(?: {_NAME_WORD})?|(?:{_GIVEN_NAME_PATTERN} ){{1,2}}{_NAME_WORD})",
    _TITLES_PATTERN,
)

# Entity types are tried in this order, and only where a word's first character matches the key.
_ENTITY_TYPES_BY_FIRST_CHAR = {
    ".": (EMAIL, SECRET, DEVICE),
    r"[\d+(]": (IP_ADDRESS, CARD, NATIONAL_ID, PHONE),
    r"\p{Lu}": (IBAN, PERSON),
}
ENTITY_TYPES = [
    spec for specs in _ENTITY_TYPES_BY_FIRST_CHAR.values() for spec in specs
]
_ANY_ENTITY_PATTERN = "|".join(
    f"(?={first_char})(?:{'|'.join(spec.pattern for spec in specs)})"
    for first_char, specs in _ENTITY_TYPES_BY_FIRST_CHAR.items()
)
MENTION_PATTERN = f"{_START_BOUNDARY}(?:{_ANY_ENTITY_PATTERN}){_END_BOUNDARY}"

# These entities are identified by their letters and digits; other characters are only formatting.
ENTITY_TYPES_WITH_SEPARATORS = [spec.name for spec in (CARD, NATIONAL_ID, PHONE, IBAN)]


def split_at_mentions(text: Column) -> Column:
    """Return a struct of the text's ``mentions`` and the ``gaps`` before, between and after them.

    If a text names a person, every standalone occurrence of a part of that name is also a mention.
    """
    people = F.filter(
        regexp_extract_all(text, lit(MENTION_PATTERN), 0),
        lambda mention: mention.rlike(_full_match_pattern(PERSON)),
    )
    names = flatten(
        transform(
            people,
            lambda person: split(
                regexp_replace(person, f"^{_TITLES_PATTERN}", ""), " "
            ),
        )
    )
    name_patterns = transform(
        array_distinct(names),
        lambda name: concat(lit("|"), name, lit("|"), upper(name)),
    )
    return let(
        concat(
            lit(f"{_START_BOUNDARY}(?:{_ANY_ENTITY_PATTERN}"),
            array_join(name_patterns, ""),
            lit(f"){_END_BOUNDARY}"),
        ),
        lambda pattern: struct(
            regexp_extract_all(text, pattern, 0).alias("mentions"),
            split(text, pattern).alias("gaps"),
        ),
    )


def _full_match_pattern(spec: EntityType) -> str:
    return f"^(?:{spec.pattern})$"


def classify_mention(mention: Column) -> Column:
    """Return the mention's entity type name. A mention that matches no pattern is part of a person's name."""
    return coalesce(
        *[
            when(mention.rlike(_full_match_pattern(spec)), spec.name)
            for spec in ENTITY_TYPES
        ],
        lit(PERSON.name),
    )


def extract_mention_prefix(mention: Column, entity_type: Column) -> Column:
    """Return the mention's non-sensitive prefix, or an empty string if it has none."""
    patterns = {spec.name: f"^(?:{spec.lead})" for spec in ENTITY_TYPES if spec.lead}
    prefixes = [
        when(entity_type == name, regexp_extract(mention, pattern, 0))
        for name, pattern in patterns.items()
    ]
    return coalesce(*prefixes, lit(""))


def normalize_entity(value: Column, entity_type: Column) -> Column:
    """Return the canonical form shared by all variants of the same entity."""
    return (
        when(
            entity_type.isin(ENTITY_TYPES_WITH_SEPARATORS),
            regexp_replace(value, "[^A-Z0-9]", ""),
        )
        .when(entity_type == SECRET.name, value)
        .otherwise(lower(value))
    )


def classify_name_part(word: Column, prefix: Column, is_last: Column) -> Column:
    """Classify a word of a person's name as a female or male given name, defaulting to surname."""
    gender_by_name = [
        when(initcap(word).isin(names), gender)
        for (_, gender), names in GIVEN_NAMES.items()
    ]
    titles = split(prefix, "[. ]+")
    gender_by_title = [
        when(~is_last & arrays_overlap(titles, lit(TITLES[gender])), gender)
        for gender in (FEMALE, MALE)
    ]
    return coalesce(*gender_by_name, *gender_by_title, lit(SURNAME))


def characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    weighted_digits = transform(characters(reverse(digits)), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10


def iban_remainder(account: Column) -> Column:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    return aggregate(
        characters(concat(substr(account, lit(5)), account.substr(1, 4))),
        lit(0),
        update_remainder,
    )


def has_valid_check_digits(entity: Column, entity_type: Column) -> Column:
    """Validate the checksum of card numbers and IBANs. Other entity types always pass."""
    return (
        when(entity_type == CARD.name, luhn_remainder(entity) == 0)
        .when(entity_type == IBAN.name, iban_remainder(entity) == 1)
        .otherwise(True)
    )
