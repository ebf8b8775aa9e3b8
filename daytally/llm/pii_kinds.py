"""PII detector definitions: candidate patterns, validators, gazetteers and context keywords.

Patterns use Java regex syntax. Quantifiers are possessive or bounded, and matches do not start
mid-run, so even megabytes of digits or letters are scanned in linear time without stack overflow.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    forall,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    when,
)


@dataclass(frozen=True)
class PiiDetector:
    """A detector whose ``pattern`` matches are candidate spans of the given ``kind``.

    ``clue`` is a prefilter regex: texts that do not match it are skipped. ``valid`` checks a
    match's format or checksum, and may return null to abstain. A valid match from a ``base``
    detector is always PII, regardless of the other votes. ``known`` and ``harmless`` are positive
    and negative gazetteer regexes, searched for within the match. ``cues`` matches context keywords
    that typically precede this kind of PII.
    """

    kind: str
    pattern: str
    clue: str
    cues: str
    valid: Callable[[Column], Column] | None = None
    known: str | None = None
    harmless: str | None = None
    base: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""
    weighted = transform(
        reverse(_extract_digits(value)), lambda digit, i: digit * (1 + i % 2)
    )
    total = aggregate(
        weighted, lit(0), lambda acc, d: acc + when(d > 9, d - 9).otherwise(d)
    )
    return size(_extract_digits(value)).between(12, 19) & (total % 10 == 0)


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_iban(value: Column) -> Column:
    """Check that the value is 1 modulo 97 after moving its first four characters to the end."""
    rotated = regexp_replace(value, "^(.{4})(.*)", "$2$1")
    characters = regexp_extract_all(rotated, lit("[A-Z0-9]"), 0)
    numbers = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )
    return remainder == 1


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common given names and surnames, honorifics, email providers, role-based
# mailboxes, street suffixes, and well-known access key prefixes.
_GIVEN_NAMES = _any_of(
    "Ahmed Alice Andrea Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena "
    "Elizabeth Emily Emma Fatima François Hans Isabel James Jane Javier Jean Jennifer John José "
    "Juan Julia Klaus Laura Linda Luis Manuel Maria María Marie Mary Michael Mohammed Nathalie "
    "Olivia Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie Stefan Susan Thomas "
    "Ursula Wei William Wolfgang"
)
_SURNAMES = _any_of(
    "Bernard Brown Chen Davis Dubois Fernández Fischer García Garcia González Johnson Jones Khan "
    "Kim Lee López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel Rodríguez Schmidt "
    "Schneider Singh Smith Taylor Wang Weber Williams Wilson"
)
_TITLES = _any_of("Dr Frau Herr Mme Mr Mrs Ms Prof Sr Sra")
_MAIL_PROVIDERS = _any_of(
    "aol gmail gmx hotmail icloud orange outlook proton web yahoo yandex"
)
_ROLES = _any_of("abuse admin info no-reply noreply postmaster sales support webmaster")
_STREETS = _any_of(
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road St Street Way"
)
_KEY_PREFIXES = _any_of(
    "AIza AKIA ASIA gh[opsu]_ github_pat_ glpat- sk_live_ xox[abp]-"
)

_DIGIT = "[0-9]"
_MAIL_CUES = _any_of("contact correo courriel e-?mail mail mailto reach write")
_PHONE_CUES = _any_of("call cell fax mobile phone tel telefon teléfono téléphone")

# Context keywords that suggest the following match is a non-personal identifier.
NEGATIVE_CUES = _any_of(
    "build checksum commit digest doi invoice isbn md5 order placeholder revision serial sha1 "
    "sha256 sku tracking version"
)

DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        _MAIL_CUES,
        valid=lambda value: lit(True),
        known=rf"(?i)@{_MAIL_PROVIDERS}\.",
        harmless=f"(?i)^{_ROLES}@",
        base=True,
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _DIGIT,
        _any_of("address client host ip login"),
        valid=_is_ip_address,
        harmless=r"^(?:0|10|127|192\.168|255)\.",
        base=True,
    ),
    PiiDetector(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        _DIGIT,
        _any_of("amex card carte credit debit karte mastercard tarjeta visa"),
        valid=_is_card_number,
        known="^(?:4[0-9]|5[1-5]|6[05])[0-9]{2}(?:[ -][0-9]{4}){3}$",
        harmless="^.{0,11}$|^.{38}",
        base=True,
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _DIGIT,
        _PHONE_CUES,
        valid=lambda value: size(_extract_digits(value)).between(9, 15),
        harmless="^.{0,7}$",
        base=True,
    ),
    PiiDetector(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        r"[\[(][aA][tT][\])]",
        _MAIL_CUES,
        valid=lambda value: value.rlike("[A-Za-z]{2}$"),
        known=rf"(?i)\b{_MAIL_PROVIDERS}\b",
        harmless=rf"(?i)^{_ROLES}\b",
    ),
    PiiDetector(
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _DIGIT,
        _PHONE_CUES,
        valid=lambda value: when(value.rlike(r"^\(?[2-9][0-9]{2}[).-] ?[2-9]"), True),
        harmless=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiDetector(
        "ssn",
        "(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        _DIGIT,
        _any_of("security ssn taxpayer"),
        valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    PiiDetector(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _DIGIT,
        _any_of("account bank compte cuenta iban konto"),
        valid=_is_iban,
    ),
    PiiDetector(
        "secret",
        r"(?<![\w-])(?=A[KS]IA|[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        "[0-9]|A[KS]IA",
        _any_of("apikey bearer key passwd password secret token"),
        valid=lambda value: when(
            value.rlike(r"^(?:A[KS]IA[A-Z0-9]{16}|gh._\w{36})$"), True
        ),
        known=f"^{_KEY_PREFIXES}",
        harmless="^[0-9]+$",
    ),
    PiiDetector(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}{_STREETS}\b",
        _DIGIT,
        _any_of("address deliver home lives? resides? ship"),
        known="(?:Avenue|Boulevard|Lane|Road|Street)$",
    ),
    PiiDetector(
        "name",
        rf"(?=[A-Z])(?<!\p{{L}})(?:{_TITLES}\.?(?: {_GIVEN_NAMES})?|{_GIVEN_NAMES})"
        r" \p{Lu}\p{Ll}++",
        "[A-Z]",
        _any_of("am author contact dear name named patient regards signed sincerely"),
        valid=lambda value: when(value.rlike(rf"^{_TITLES}\b"), True),
        known=f" {_SURNAMES}$",
        harmless=f" (?:{_STREETS}|Airport|Foundation|Hospital|Museum|University)$",
    ),
)
