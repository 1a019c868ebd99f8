"""Synthetic labelled sentences, for fitting a PII detector without annotated data."""

import json
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# Placeholders: # is a digit, % a digit from 2 to 9, ^ a hexadecimal digit, ~ a name and ! the Luhn check digit.
# These are PII by format alone, unless the context indicates otherwise.
_DISTINCTIVE_FORMATS = {
    "email": (
        "~.~@~.org",
        "~##@~.com",
        "~é~@~.fr",
        "~ [at] ~ [dot] com",
        "~(at)~.de",
        "~ at ~ dot com",
        "~ @ ~.net",
        "~.~##[at]~[dot]co[dot]uk",
    ),
    "ip": (
        "2001:^^^:^^^^:^^^^:^^^^:^^^^:^^^:^^^^",
        "2a0^:^^^^::^^^^:^^",
        "fe80::^^^^:^^^^:^^^^:^^^^",
        "2001:db8::#",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "4###.####.####.###!",
        "37## ###### ####!",
        "4###########!",
        "2##############!",
        "6011###########!",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-%##-%##-####",
        "0%# #### ####",
        "0% ## ## ## ##",
        "0%##/#######",
        "+%# %## ####",
        "+%# %#/#######",
        "(0%#) #######",
        "0%.##.##.##.##",
    ),
    "ssn": ("%##-##-####", "1##-##-####"),
}

# These are PII only when the context indicates it.
_AMBIGUOUS_FORMATS = {
    "card": ("%###############", "%### #### #### ####", "%###-####-####-####"),
    "phone": ("%#########", "%##-####", "%## ### ###", "%## %## ####", "%#######"),
    "ssn": ("%########", "%## ## ####"),
}

_NON_PII_FORMATS = (
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/2#/20##",
    "19##-20##",
    "1#:%#:%#",
    "0#:##:##:##",
    "% ### ###",
    "1#.###.###.###",
    "#.##############",
    "%#.######",
    "17########",
    "17###########",
    "978-#-###-#####-#",
    "978##########",
    "1#.#.#####.###",
    "^^a#############f^^",
    "^b#########c^",
    "~@#.#.#",
    "%# @ #.##",
    "add::face",
    "1 2 3 4 5 6 7 8",
    "19## 19## 20##",
    "$%######",
    "~/%########/~",
    "%###### people",
    "%## ### ### EUR",
    "1###############",
    "9###############",
    "::#",
    "%##.%##.%##.%##",
    "%##.1#.%##.#",
    "^^:^^:^^:^^:^^:^^",
    "0###############",
    "%####-####",
)

_PII_PREFIXES = {
    "email": ("Write to", "E-mail:", "Contact", "Courriel :"),
    "ip": ("Login from", "The client address is", "IPv6"),
    "card": ("My card number is", "Visa", "Kreditkarte:", "Pago con tarjeta"),
    "phone": ("Call me on", "Tel.", "Phone:", "Telefon", "Mi teléfono es", "Fax"),
    "ssn": ("SSN:", "Social security number", "Taxpayer no."),
}
_NON_PII_PREFIXES = (
    "Your order",
    "Invoice no.",
    "Serial",
    "Tracking code",
    "Rechnung",
    "Ref:",
    "Build",
)
_NEUTRAL_PREFIXES = (
    "",
    "It says",
    "and then",
    "Das war",
    "voici",
    "Lo vimos en la lista:",
    "See below.\n",
    "notes |",
)
_SUFFIXES = ("", ".", " and so on.", ", bitte.", " pour le moment", "!!", "\nThanks")
_NAMES = ("ada", "kim", "robin", "noor", "example", "post", "sasha", "lindqvist", "mx")

_SENTENCES_PER_CASE = 30


def _fill_template(template: str, rng: random.Random) -> str:
    choices = {"#": "0123456789", "%": "23456789", "^": "0123456789abcdef", "~": _NAMES}
    value = re.sub("[#%^~]", lambda match: rng.choice(choices[match[0]]), template)
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return value.replace("!", str(-luhn_sum % 10))


def _build_cases() -> list[tuple[str, tuple[str, ...], str | None]]:
    """Return ``(template, prefixes, kind)`` tuples, where ``kind`` is the label in that context or None for non-PII."""
    cases = [
        (template, _NEUTRAL_PREFIXES + _NON_PII_PREFIXES[:2], None)
        for template in _NON_PII_FORMATS
    ]
    for kind, pii_prefixes in _PII_PREFIXES.items():
        for template in _DISTINCTIVE_FORMATS[kind]:
            kind_after_non_pii_prefix = None if kind in _AMBIGUOUS_FORMATS else kind
            cases.append((template, pii_prefixes + _NEUTRAL_PREFIXES, kind))
            cases.append((template, _NON_PII_PREFIXES, kind_after_non_pii_prefix))
        for template in _AMBIGUOUS_FORMATS.get(kind, ()):
            cases += [
                (template, pii_prefixes, kind),
                (template, _NEUTRAL_PREFIXES + _NON_PII_PREFIXES[:2], None),
            ]
    return cases


def generate_labelled_sentences(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate a few thousand rows of ``text`` with ground-truth ``spans`` (``kind``, ``start`` and ``end``)."""
    rng, rows = random.Random(seed), []
    for template, prefixes, kind in _build_cases() * _SENTENCES_PER_CASE:
        prefix = f"{rng.choice(prefixes)} ".lstrip()
        value = _fill_template(template, rng)
        spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}]
            if kind
            else []
        )
        rows.append({"text": prefix + value + rng.choice(_SUFFIXES), "spans": spans})
    schema = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), schema))
    )
