"""PII entity kinds: how each is detected and normalised, and how its surrogate is generated and formatted.

Everything here is a column expression that uses only built-in Spark functions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    format_string,
    initcap,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    sort_array,
    split,
    substr,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from loanlens.llm import person_names
from loanlens.llm.person_names import FEMALE, GIVEN_NAMES, MALE, TITLES

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NUMBER_START = rf"{_START}(?<!\d\.)"
_NUMBER_END = rf"{_END}(?!\.\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{M}\p{N}._%+-]"
_COUNTRY_CODE = r"^\+(?:[17]|\d{1,3}(?=\D)|\d\d)"
_NAME = r"\p{Lu}(?:'\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,2}" + _END
_TITLE = "|".join(TITLES.values())
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_PERSON = rf"(?=\p{{Lu}}){_START}(?:(?:(?:{_TITLE}) ){{1,3}}+|(?=(?:{_GIVEN_NAME}) {_NAME}))({_NAME}(?: {_NAME}){{0,2}})"


class SurrogateAttempt(NamedTuple):
    """One attempt at a surrogate. ``seed`` is secret and varies by attempt; a higher ``level`` widens the value space."""

    identity: Column
    gender: Column
    seed: Column
    secret: Column
    level: int

    def number(self, position: Column | int, upper_bound: Column | int) -> Column:
        """Return a seeded pseudorandom integer in [0, ``upper_bound``), independent for each position."""
        return pmod(xxhash64(self.seed, lit(position)), lit(upper_bound)).cast("int")

    def pick(self, position: int, choices: Sequence[str]) -> Column:
        """Return a seeded pseudorandom element of ``choices``."""
        return split(lit(" ".join(choices)), " ")[self.number(position, len(choices))]

    def scrambled(self, text: Column) -> Column:
        """Replace each letter and digit with a seeded pseudorandom character of the same class and script."""

        def replace_char(char: Column, position: Column) -> Column:
            alphabet = _first_matching_key(
                {
                    letters: char.rlike(pattern)
                    for pattern, letters in person_names.ALPHABETS.items()
                }
            )
            return coalesce(
                alphabet.substr(self.number(position, length(alphabet)) + 1, lit(1)),
                char,
            )

        return array_join(transform(split(text, ""), replace_char), "")

    def widened(self, text: Column) -> Column:
        """Scramble the text, appending extra digits once format-preserving attempts have repeatedly collided."""
        return self.scrambled(concat(text, lit("0" * max(self.level - 2, 0))))


def _first_matching_key(conditions: Mapping[str, Column]) -> Column:
    return coalesce(*(when(condition, key) for key, condition in conditions.items()))


def interleave(left: Column, right: Column) -> Column:
    """Concatenate alternating elements of two string arrays, starting with ``left``."""
    return array_join(zip_with(left, right, lambda x, y: concat_ws("", x, y)), "")


def _alphanumerics(mention: Column) -> Column:
    return regexp_replace(mention, "[^0-9A-Z]", "")


def _apply_layout(mention: Column, surrogate: Column) -> Column:
    return interleave(split(mention, "[0-9A-Z]"), split(surrogate, ""))


def _strip_country_code(phone: Column) -> Column:
    return regexp_replace(phone, _COUNTRY_CODE, "")


def _generate_email(draw: SurrogateAttempt) -> Column:
    """Generate a surrogate email address, mapping each domain consistently and preserving the top-level domain."""
    local_part = substring_index(draw.identity, "@", 1)
    domain = substring_index(draw.identity, "@", -1)
    domain_draw = draw._replace(seed=sha2(concat(draw.secret, domain), 256))
    domain_prefix = domain_draw.scrambled(regexp_replace(domain, "[^.]+$", ""))
    return concat(
        draw.widened(local_part),
        lit("@"),
        domain_prefix,
        substring_index(domain, ".", -1),
    )


def _generate_card_number(draw: SurrogateAttempt) -> Column:
    """Generate a surrogate card number with the same first digit (the card network) and a valid Luhn check digit."""
    payload = concat(
        F.left(draw.identity, lit(1)), draw.widened(substr(draw.identity, lit(3)))
    )
    reversed_digits = split(reverse(payload), "")
    terms = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 1, digit)
        .otherwise(_luhn_double(digit))
        .cast("int"),
    )
    return concat(
        payload, pmod(aggregate(terms, lit(0), lambda acc, term: acc - term), lit(10))
    )


def _luhn_double(digit: Column) -> Column:
    return translate(digit, "0123456789", "0246813579")


def _generate_iban(draw: SurrogateAttempt) -> Column:
    """Generate a surrogate IBAN with the same country code and valid check digits."""
    country = F.left(draw.identity, lit(2))
    account = upper(draw.widened(substr(draw.identity, lit(5))))
    values = transform(
        split(concat(account, country, lit("00")), ""), lambda c: conv(c, 36, 10)
    )
    remainder = aggregate(
        values, lit(0), lambda acc, digits: concat(acc, digits).cast("int") % 97
    )
    return concat(country, format_string("%02d", 98 - remainder), account)


def _generate_ip_address(draw: SurrogateAttempt) -> Column:
    """Generate a surrogate IP address, preserving each octet's digit count unless attempts have repeatedly collided."""

    def generate_octet(octet: Column, position: Column) -> Column:
        range_start, range_size = (
            element_at(lit(by_length), length(octet))
            for by_length in ([1, 10, 100], [9, 90, 155])
        )
        return (
            range_start + draw.number(position, range_size)
            if draw.level <= 2
            else draw.number(position, 256)
        ).cast("string")

    return array_join(transform(split(draw.identity, r"\."), generate_octet), ".")


def _generate_name(draw: SurrogateAttempt) -> Column:
    """Generate a given name of the same gender and script, hyphenated if needed. Other names are built from syllables."""
    script_matches = {
        script: draw.identity.rlike(rf"^\p{{Is{script}}}")
        for script in person_names.SYLLABLES
    }
    script = coalesce(_first_matching_key(script_matches), lit("Latin"))
    family_name_gender = when(
        draw.identity.rlike(person_names.FEMALE_FAMILY_NAME), FEMALE
    ).otherwise(MALE)
    branches = []
    for (name_script, gender), names in GIVEN_NAMES.items():
        given_name = concat_ws(
            "-", *(draw.pick(position, names) for position in range(max(draw.level, 1)))
        )
        syllables = (
            draw.pick(position, person_names.SYLLABLES[name_script])
            for position in range(max(draw.level + 1, 2))
        )
        family_name = initcap(
            concat(*syllables, lit(person_names.FAMILY_ENDINGS[name_script, gender]))
        )
        is_match = (script == name_script) & (
            coalesce(draw.gender, family_name_gender) == gender
        )
        branches.append(
            when(
                is_match, when(draw.gender.isNull(), family_name).otherwise(given_name)
            )
        )
    return coalesce(*branches)


@dataclass(frozen=True)
class EntityKind:
    """A kind of PII. Mentions with equal ``identity`` are one entity; ``written`` formats a surrogate like a mention."""

    pattern: str | None
    surrogate: Callable[[SurrogateAttempt], Column]
    identity: Callable[[Column], Column] = lambda mention: mention
    written: Callable[[Column, Column], Column] = lambda mention, surrogate: surrogate


# Earlier patterns take precedence at the same position. Names have no fixed pattern because they are extracted per text.
ENTITY_KINDS = {
    "email": EntityKind(
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++@(?:[\p{{L}}\p{{N}}-]{{1,63}}\.){{1,8}}\p{{L}}{{2,24}}",
        _generate_email,
        lower,
        lambda mention, surrogate: when(
            mention == upper(mention), upper(surrogate)
        ).otherwise(surrogate),
    ),
    "iban": EntityKind(
        rf"{_START}[A-Z]{{2}}\d\d ?[A-Z0-9]{{4}}(?: ?\d{{4}}){{2,6}}(?: ?\d{{1,3}})?{_END}",
        _generate_iban,
        _alphanumerics,
        _apply_layout,
    ),
    "card": EntityKind(
        rf"{_NUMBER_START}(?:\d{{4}}(?:[ -]?\d{{4}}){{3}}|3\d{{3}}[ -]?\d{{6}}[ -]?\d{{5}}){_NUMBER_END}",
        _generate_card_number,
        _alphanumerics,
        _apply_layout,
    ),
    "national_id": EntityKind(
        rf"{_NUMBER_START}\d{{3}}-\d\d-\d{{4}}{_NUMBER_END}",
        lambda draw: draw.widened(draw.identity),
        _alphanumerics,
        _apply_layout,
    ),
    "ip_address": EntityKind(
        rf"{_NUMBER_START}{_OCTET}(?:\.{_OCTET}){{3}}{_NUMBER_END}",
        _generate_ip_address,
    ),
    "phone": EntityKind(
        rf"{_NUMBER_START}(?:(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,5}}\) ?|\d{{3}}[.-])\d{{3,4}}[ .-]\d{{4}}"
        rf"|\+\d(?:[ .-]?\d){{7,14}}){_NUMBER_END}",
        lambda draw: draw.widened(draw.identity),
        lambda mention: _alphanumerics(_strip_country_code(mention)),
        lambda mention, surrogate: concat(
            regexp_extract(mention, _COUNTRY_CODE, 0),
            _apply_layout(_strip_country_code(mention), surrogate),
        ),
    ),
    "name": EntityKind(None, _generate_name),
}


def dispatch_by_kind(
    kind: Column, build_expr: Callable[[EntityKind], Column]
) -> Column:
    """Build an expression per entity kind and select the one that matches each row's ``kind``."""
    return coalesce(
        *(
            when(kind == name, build_expr(entity_kind))
            for name, entity_kind in ENTITY_KINDS.items()
        )
    )


def classify_mention(mention: Column) -> Column:
    """Return the entity kind of a ``mention_pattern`` match."""
    kind_matches = {
        name: mention.rlike(f"^(?:{kind.pattern})$")
        for name, kind in ENTITY_KINDS.items()
        if kind.pattern
    }
    return coalesce(_first_matching_key(kind_matches), lit("name"))


def may_have_mentions(text: Column) -> Column:
    """Cheaply check whether a text may contain PII, with no false negatives. Returns false for null."""
    return coalesce(
        text.contains("@")
        | text.rlike(r"\d(?:[ .()-]{0,2}\d){3}")
        | text.rlike(_PERSON),
        lit(False),
    )


def mention_pattern(text: Column) -> Column:
    """Build the regex for a text's mentions: all identifiers, plus every word of the person names detected in it.

    A name is detected by a preceding title, or by a known given name followed by another capitalised word.
    """
    detected_names = array_join(regexp_extract_all(text, lit(_PERSON), 1), " ")
    name_alternation = array_join(
        sort_array(array_distinct(split(detected_names, " ")), asc=False), "|"
    )
    name_pattern = concat(
        lit(rf"(?=\p{{Lu}}){_START}(?:"),
        nullif(name_alternation, lit("")),
        lit(f"){_END}"),
    )
    return concat_ws(
        "|",
        lit("|".join(kind.pattern for kind in ENTITY_KINDS.values() if kind.pattern)),
        name_pattern,
    )


def extract_titled_given_names(text: Column, gender: str) -> Column:
    """Extract the distinct first words of full names that follow a title of the given gender."""
    pattern = rf"(?=\p{{Lu}}){_START}(?:{TITLES[gender]}) ({_NAME}) {_NAME}"
    return array_distinct(regexp_extract_all(text, lit(pattern), 1))


def infer_gender(word: Column, titled_names: Mapping[str, Column]) -> Column:
    """Infer a given name's gender from the name lists, falling back to its title in the text; null for other words."""
    first_part = substring_index(word, "-", 1)
    known_genders = (
        when(first_part.rlike(f"^({'|'.join(names)})$"), gender)
        for (_, gender), names in GIVEN_NAMES.items()
    )
    return coalesce(
        *known_genders,
        _first_matching_key(
            {
                gender: array_contains(names, word)
                for gender, names in titled_names.items()
            }
        ),
    )
