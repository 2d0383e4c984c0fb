"""PII candidate patterns and the weak labelers that vote on each candidate.

Patterns use possessive quantifiers and look-behinds that do not change what they match, but
prevent quadratic backtracking and stack overflows on very long words or numbers.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    transform,
    when,
)

Test = Callable[[Column], Column]


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common given names, mail providers, and words that indicate an organisation.
_GIVEN_NAMES = _any_of(
    """Ahmed Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emma Francisco Hans Isabel Ivan James Jane Jean Jennifer John José Juan Julia Klaus
    Laura Linda Luis Manuel Maria Marie Mary Michael Michel Mohammed Olga Patricia Paul Peter Pierre
    Richard Robert Sarah Sophie Stefan Susan Thomas Ursula Wei William"""
)
_MAIL_PROVIDERS = _any_of(
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"
)
_ORGANISATION_WORDS = _any_of(
    "Bank College Company Foundation Group Inc Institute License Ltd Public University"
)
_ROLE_ACCOUNTS = _any_of("admin contact info no-reply noreply sales support webmaster")
# Context words suggesting that the following number or name does not identify a person.
_NON_PERSONAL_CUES = _any_of(
    "build chapter invoice isbn item model order release serial sku version"
)
# A single repeated digit or word, typical of placeholders.
_PLACEHOLDER_PATTERN = r"^\D*+(\d)(?:\D*+\1)++\D*+$|^(\S++)(?: \2)++$"


@dataclass(frozen=True)
class PiiPattern:
    """The regex for one kind of PII, with the settings that labelers use to vote on its matches.

    If ``is_base`` is set, a match that passes ``is_valid`` is always treated as PII. ``layout`` is a
    weaker, regex-based format check. ``known`` and ``impersonal`` are gazetteer patterns for the
    value, and ``cues`` are context words that precede it. ``needs`` is a cheap prefilter regex: only
    texts that match it are searched.
    """

    kind: str
    pattern: str
    needs: str
    cues: str
    is_valid: Test | None = None
    layout: str | None = None
    known: str | None = None
    impersonal: str | None = None
    is_base: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return length(_extract_digits(value)).between(12, 19) & passes_luhn


def _is_valid_iban(value: Column) -> Column:
    """Check the ISO 13616 checksum: moving the first four characters to the end gives 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), update_remainder)
        == 1
    )


_DIGIT = "[0-9]"
_PHONE_CUES = "call fax mobile phone tel telefon téléphone teléfono"
PII_PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues="contact correo courriel email mail write",
        is_valid=lambda value: lit(True),
        known=f"(?i)@{_MAIL_PROVIDERS}",
        impersonal=f"(?i)^{_ROLE_ACCOUNTS}@",
        is_base=True,
    ),
    PiiPattern(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs=_DIGIT,
        cues="client host ip login",
        is_valid=_is_valid_ipv4,
        impersonal=r"^(?:0|10|127|192\.168)\.",
        is_base=True,
    ),
    PiiPattern(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs=_DIGIT,
        cues="amex card carte karte mastercard tarjeta visa",
        is_valid=_is_valid_card_number,
        known=r"^(?:3[47]|4\d|5[1-5]|6[05])(?:[ -]?\d){13,14}$",
        impersonal=r"^.{1,11}$",
        is_base=True,
    ),
    PiiPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=_DIGIT,
        cues=_PHONE_CUES,
        is_valid=lambda value: length(_extract_digits(value)).between(9, 15),
        known=r"^\+(?:1|7|33|34|39|44|49|52|55|81|86|91)",
        is_base=True,
    ),
    PiiPattern(
        "local_phone",
        r"(?<![\w.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])",
        needs=_DIGIT,
        cues=_PHONE_CUES,
        layout=r"^\(?[2-9]\d\d\D+[2-9]",
        impersonal=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiPattern(
        "national_id",
        r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
        needs=_DIGIT,
        cues="security ssn taxpayer",
        layout=r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)",
    ),
    PiiPattern(
        "bank_account",
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        needs=_DIGIT,
        cues="account compte cuenta iban konto",
        is_valid=_is_valid_iban,
        known=r"^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL|PL)",
    ),
    PiiPattern(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Dr|Frau|Herr|Mr|Mrs|Ms) \p{Lu}\p{Ll}++",
        needs=" ",
        cues="dear dr frau herr madame monsieur mr mrs ms name señor señora signed",
        known=f"^{_GIVEN_NAMES} ",
        impersonal=rf"\b{_ORGANISATION_WORDS}\b",
    ),
)


def _follows_cue(preceding_text: Column, cues: str) -> Column:
    """Check whether any of the last three words of ``preceding_text`` is a cue."""
    return preceding_text.rlike(rf"(?iU)\b{_any_of(cues)}\b(?:\W++\w++){{0,2}}\W*+$")


def _matches_gazetteer(value: Column, gazetteer: str | None) -> Column:
    return value.rlike(gazetteer) if gazetteer else lit(False)


def _vote_on_validity(shape: PiiPattern, match: Column) -> Column:
    return (
        when(shape.is_valid(match["value"]), 1).otherwise(-1)
        if shape.is_valid
        else lit(0)
    )


def _vote_on_layout(shape: PiiPattern, match: Column) -> Column:
    return (
        when(match["value"].rlike(shape.layout), 1).otherwise(-1)
        if shape.layout
        else lit(0)
    )


def _vote_if(vote: int, condition: Column) -> Column:
    return when(condition, vote).otherwise(0)


# Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain).
LABELERS: dict[str, Callable[[PiiPattern, Column], Column]] = {
    "regex_validity": _vote_on_validity,
    "regex_layout": _vote_on_layout,
    "regex_placeholder": lambda shape, match: _vote_if(
        -1, match["value"].rlike(_PLACEHOLDER_PATTERN)
    ),
    "gazetteer_known": lambda shape, match: _vote_if(
        1, _matches_gazetteer(match["value"], shape.known)
    ),
    "gazetteer_other": lambda shape, match: _vote_if(
        -1, _matches_gazetteer(match["value"], shape.impersonal)
    ),
    "context_person": lambda shape, match: _vote_if(
        1, _follows_cue(match["before"], shape.cues)
    ),
    "context_thing": lambda shape, match: _vote_if(
        -1, _follows_cue(match["before"], _NON_PERSONAL_CUES)
    ),
}
