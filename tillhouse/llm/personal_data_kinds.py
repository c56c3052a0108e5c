"""Definitions of each kind of personal data (PII): candidate patterns, validators, gazetteers and context cues.

Patterns use Java regex syntax. They are possessive and only match from the start of a character run, so they run in
linear time and cannot overflow the stack, regardless of text length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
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


def any_of(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated alternatives."""
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common given and family names, words that indicate a place or organization, and well-known prefixes.
GIVEN_NAMES = any_of(
    """Ahmed Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth
    Emily Emma Fatima François Hans Isabel James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen
    Karen Klaus Laura Linda Lisa Luis Manuel Maria María Marie Mary Michael Michel Mohammed Nathalie Olivia Patricia
    Paul Peter Petra Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang"""
)
FAMILY_NAMES = any_of(
    """Anderson Becker Bernard Brown Chen Davis Dubois Durand Fernández Fischer Garcia García González Johnson Jones
    Khan Kim Lee López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel Pérez Rodríguez Sánchez Schmidt
    Schneider Singh Smith Taylor Wagner Wang Weber Williams Wilson"""
)
PLACE_WORDS = any_of(
    """Airport Avenue Bank Church City College Company County East Hospital Hotel Inc Island Lake Ltd Museum New North
    Park River Road Saint San School South Square Station Street United University West"""
)
TITLES = "Contact Dear Doctor Dr Frau Hello Herr Hi Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
EMAIL_TLDS = any_of("au ca ch com de edu es eu fr gov info io it net nl nz org uk")
SHARED_MAILBOXES = any_of(
    "admin info no-reply noreply postmaster sales support webmaster"
)
LOCAL_NETWORKS = any_of(
    r"0\. 10\. 127\. 169\.254\. 172\.(?:1[6-9]|2\d|3[01])\. 192\.168\. 255\. ::1\z fe80:"
)
CARD_ISSUERS = any_of("2[2-7] 3[04-8] 4 5[1-5] 6011 62 64[4-9] 65")
CALLING_CODES = any_of(
    "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 54 55 61 64 81 82 86 91"
)
TOLL_FREE_CODES = any_of("800 833 844 855 866 877 888")
IBAN_COUNTRIES = any_of("AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE")
KEY_PREFIXES = any_of("AIza AKIA ASIA ghp_ github_pat_ glpat- sk- sk_live_ xox[abp]-")

# Negative context words: a number or name that follows one is usually not personal data.
COUNTER_CUES = any_of(
    "build checksum commit digest doi hash invoice isbn md5 model order release serial sha1 sha256 sku tracking version"
)


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_ip(value: Column) -> Column:
    return _is_ipv4(value) | value.rlike(
        r"\A(?:\w+:){7}\w+\z|\A\w{4}(?::\w+)*::\w+(?::\w+)*\z"
    )


def _is_card(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    checksum = aggregate(
        transform(reversed_digits, luhn_term), lit(0), lambda acc, term: acc + term
    )
    return length(_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    """Check that the value has 9 to 15 digits in an international, North American or European phone format."""
    return length(_digits(value)).between(9, 15) & value.rlike(
        r"\A(?:[+(]|0[1-9]|\d{3}([.-])\d{3}\1\d{4}\z)"
    )


def _is_iban(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    With the country code and check digits moved to the end and letters mapped to 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), update_remainder)
        == 1
    )


@dataclass(frozen=True)
class PersonalDataKind:
    """Detection rules for one kind of personal data.

    Matches of ``certain`` that pass the ``well_formed`` validator are always reported. Matches of ``possible`` are
    scored by the classifier. Both patterns are skipped if the text fails the prefilter named by ``sign``. The
    gazetteer votes negative if a value matches ``listed_against``, and otherwise positive if it matches ``listed``.
    ``cues`` holds context words that typically precede a value of this kind.
    """

    name: str
    sign: str | None
    possible: str
    cues: str
    certain: str | None = None
    well_formed: Callable[[Column], Column] | None = None
    listed: str | None = None
    listed_against: str | None = None


# Cheap checks that a text must pass before a kind's patterns are evaluated.
PREFILTERS = {
    "at": lambda text: text.contains("@")
    | text.contains("[at]")
    | text.contains("(at)"),
    "digit": lambda text: text.rlike("[0-9]"),
}

KINDS = (
    PersonalDataKind(
        "email",
        sign="at",
        certain=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        possible=r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        well_formed=lambda value: lit(True),
        listed=rf"\W{EMAIL_TLDS}\z",
        listed_against=rf"\A{SHARED_MAILBOXES}\b",
        cues="contact correo courriel e-mail email mail mailto reach write",
    ),
    PersonalDataKind(
        "ip",
        sign="digit",
        certain=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        possible=r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])",
        well_formed=_is_ip,
        listed_against=rf"\A{LOCAL_NETWORKS}",
        cues="address client host ip ipv4 ipv6 login server",
    ),
    PersonalDataKind(
        "card",
        sign="digit",
        certain=r"[0-9](?:[\x20-]?[0-9])++",
        possible=r"(?<![\w.])(?:\d{13,19}+|\d{4}(?:[ .-]\d{4}){3})(?!\w)",
        well_formed=_is_card,
        listed=rf"\A{CARD_ISSUERS}",
        listed_against=rf"\A(?!{CARD_ISSUERS})",
        cues="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
    ),
    PersonalDataKind(
        "phone",
        sign="digit",
        certain=r"\+[0-9][\x20().0-9-]+[0-9]",
        possible=r"(?<![\w+.-])(?:\(\d{2,5}\) ?|\d{2,5}[ .-])\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?![.-]?\w)",
        well_formed=_is_phone,
        listed=rf"\A(?:\+|00){CALLING_CODES}",
        listed_against=rf"\A(?:\+1 ?)?\(?0?{TOLL_FREE_CODES}",
        cues="call cell fax mobile phone tel telefon teléfono telephone téléphone",
    ),
    PersonalDataKind(
        "ssn",
        sign="digit",
        possible=r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
        well_formed=lambda value: value.rlike(r"\A(?!000|666|9)\d+-(?!00)\d+-(?!0000)"),
        listed_against=any_of("078-05-1120 123-45-6789 219-09-9999"),
        cues="security social ssn taxpayer",
    ),
    PersonalDataKind(
        "iban",
        sign="digit",
        possible=r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        well_formed=_is_iban,
        listed=rf"\A{IBAN_COUNTRIES}",
        cues="account bank compte cuenta iban konto transfer",
    ),
    PersonalDataKind(
        "secret",
        sign="digit",
        possible=r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+",
        listed=rf"\A{KEY_PREFIXES}",
        cues="api_key apikey bearer credential key passwd password secret token",
    ),
    PersonalDataKind(
        "person",
        sign=None,
        possible=rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!{any_of(TITLES)})(?: \p{{Lu}}\.)? \p{{Lu}}\p{{Ll}}\p{{L}}*+",
        listed=rf"\A{GIVEN_NAMES} | {FAMILY_NAMES}\z",
        listed_against=rf"\b{PLACE_WORDS}\b",
        cues=f"{TITLES} name named patient regards signed sincerely",
    ),
)
