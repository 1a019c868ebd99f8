"""SQL expressions that generate candidate PII spans and extract their format and context features.

The patterns use possessive quantifiers and only match from the start of a run of their characters, so they
take linear time and constant stack space on any text.
"""

from collections.abc import Sequence
from typing import NamedTuple

from touchline.llm.array_sql import let, prefix_scan
from touchline.llm.boosted_trees import MAX_FEATURE_VALUE

PII_KINDS = ("email", "ip", "card", "phone", "ssn")

_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 32, 12


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost non-overlapping matches of ``pattern`` whose ``value`` passes ``check``.

    ``sign`` is a cheap prefilter on the ``source`` text that must be true whenever the pattern matches.
    """

    kind: str
    sign: str
    pattern: str
    check: str = "true"


def _extract_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]+', '')"


def _passes_luhn(digits: str) -> str:
    digit = f"int(substr({digits}, -place, 1))"
    term = f"IF(place % 2 = 1, {digit}, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[{digit}])"
    return f"aggregate(sequence(1, length({digits})), 0, (total, place) -> total + {term}) % 10 = 0"


# Well-formed values that are treated as PII regardless of context.
HIGH_CONFIDENCE_GENERATORS = (
    CandidateGenerator(
        "email",
        "contains(source, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip",
        "has_digit",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> part RLIKE '^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?$')",
    ),
    CandidateGenerator(
        "card",
        "has_digit",
        r"[0-9](?:[ -]?[0-9])++",
        let(
            f"IF(digits RLIKE '^.{{14,19}}$', {_passes_luhn('digits')}, false)",
            digits=_extract_digits("value"),
        ),
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"{_extract_digits('value')} RLIKE '^.{{10,15}}$'",
    ),
)

# Permissive patterns that also match dates, prices and order numbers. Matches may overlap; the classifier filters them.
AMBIGUOUS_GENERATORS = (
    CandidateGenerator(
        "email",
        " OR ".join(
            f"contains(source, '{marker}')"
            for marker in ("@", "[at]", "(at)", "dot]", "dot)", " dot ")
        ),
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++"
        r"(?: ?(?:@|\[at\]|\(at\)) ?| at (?=[\p{L}0-9-]++(?: dot | ?[\[(]dot[\])])))"
        r"[\p{L}0-9-]++(?:(?:\.| dot | ?[\[(]dot[\])] ?)[\p{L}0-9-]++)++",
    ),
    CandidateGenerator(
        "ip",
        "contains(source, ':')",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        "has_digit",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?)(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"(?<![\w+(-])[+(]?[0-9](?:(?:[ ./-]|\) ?| \()?[0-9]){6,14}+(?!\w)",
    ),
    CandidateGenerator(
        "ssn", "has_digit", r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"
    ),
)

# Keywords that precede each PII kind, and those that precede non-PII numbers, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv6|address|host|client|login|adresse",
    "card": "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|dial|telefon|téléphone|tél|teléfono|móvil",
    "ssn": "ssn|social security|taxpayer",
}
_NON_PII_KEYWORDS = (
    "order|invoice|ref|reference|isbn|sku|serial|version|build|tracking|ticket|total|price|date|timestamp|"
    "bestellung|rechnung|commande|facture|pedido|factura"
)
_UNITS = "%|€|usd|eur|km|kg|ms|bytes|units|people"


def _preceded_by_keyword(keywords: str) -> str:
    return rf"span.before RLIKE r'(?iu)(?<!\p{{L}})({keywords})(?!\p{{L}})'"


def _count_matches(pattern: str) -> str:
    return f"regexp_count(span.value, r'{pattern}')"


_KIND_KEYWORD_CASES = " ".join(
    f"WHEN {PII_KINDS.index(kind)} THEN {_preceded_by_keyword(keywords)}"
    for kind, keywords in _CONTEXT_KEYWORDS.items()
)

FEATURES = {
    "kind": "span.kind",
    "characters": "length(span.value)",
    "digits": "length(digits)",
    "letters": _count_matches(r"\p{L}"),
    "digit_groups": _count_matches("[0-9]+"),
    "first_group": "length(regexp_extract(span.value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(span.value), '^[0-9]*', 0))",
    "spaces": _count_matches(" "),
    "dots": _count_matches("[.]"),
    "dashes": _count_matches("-"),
    "colons": _count_matches(":"),
    "brackets": _count_matches(r"[(\[]"),
    "elided": "contains(span.value, '::')",
    "dialling_prefix": "span.value RLIKE '^[(]?[+0]'",
    "issuer_prefix": "span.value RLIKE '^[2-6]'",
    "luhn": f"IF(digits RLIKE '^.{{13,19}}$', {_passes_luhn('digits')}, false)",
    "date_like": r"span.value RLIKE r'^((19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](19|20)\d\d)\b'",
    "own_cue": f"CASE span.kind {_KIND_KEYWORD_CASES} END",
    "harmless_cue": _preceded_by_keyword(_NON_PII_KEYWORDS),
    "glued_before": r"span.before RLIKE r'([\p{L}_/#$€]|\d[.,])\z'",
    "glued_after": r"span.after RLIKE r'^([\p{L}_]|[.,]\d)'",
    "unit_after": rf"span.after RLIKE r'(?i)^ ?({_UNITS})(?!\p{{L}})'",
}

# Feature vector of the candidate bound to ``span``, as an array of small integers.
SPAN_FEATURES = let(
    f"array({', '.join(f'least(int({expr}), {MAX_FEATURE_VALUE})' for expr in FEATURES.values())})",
    digits=_extract_digits("span.value"),
)


def _generator_candidates_sql(generator: CandidateGenerator) -> str:
    """Build SQL for one generator's candidates, deriving offsets from the lengths of the matches and their gaps."""
    span_sql = f"""named_struct(
        'kind', {PII_KINDS.index(generator.kind)}, 'start', ends[nth] - length(value), 'end', ends[nth], 'value', value,
        'before', right(gaps[nth], {_CHARACTERS_BEFORE}), 'after', left(gaps[nth + 1], {_CHARACTERS_AFTER}))"""
    valid_spans_sql = let(
        f"filter(transform(found, (value, nth) -> IF({generator.check}, {span_sql}, NULL)), span -> span IS NOT NULL)",
        gaps=f"split(source, r'{generator.pattern}')",
        ends=prefix_scan(
            "transform(found, (value, nth) -> length(gaps[nth]) + length(value))"
        ),
    )
    matches_sql = f"IF({generator.sign}, regexp_extract_all(source, r'{generator.pattern}', 0), array())"
    return let(f"IF(size(found) > 0, {valid_spans_sql}, array())", found=matches_sql)


def candidate_spans_sql(generators: Sequence[CandidateGenerator]) -> str:
    """Build SQL for the candidate spans of all ``generators``. Must be used inside :func:`bind_text_column`.

    Each candidate has a ``kind`` (an index into :data:`PII_KINDS`), a ``start`` and exclusive ``end`` in code
    points, the matched ``value``, and the text just ``before`` and ``after`` it.
    """
    return f"concat({', '.join(map(_generator_candidates_sql, generators))})"


def bind_text_column(expr: str) -> str:
    """Bind an expression that uses :func:`candidate_spans_sql` to the ``text`` column, treating null as empty."""
    return let(expr, source="coalesce(text, '')", has_digit="source RLIKE '[0-9]'")
