"""Pattern-based detection of email addresses, IP addresses, card numbers and phone numbers."""

from typing import NamedTuple

from topicmill.llm.cleaning.spans import let, find_match_spans


class _PiiRule(NamedTuple):
    """A detection rule for one type of PII.

    ``required`` is a substring of every match, used as a prefilter. ``check`` is a SQL predicate
    that validates the matched ``span.value``.
    """

    name: str
    required: str
    pattern: str
    check: str


_LUHN_SUM_SQL = (
    "aggregate(transform(split(reverse(digits), ''), (digit, i) -> int(digit) * (1 + i % 2)), "
    "0, (total, n) -> total + if(n > 9, n - 9, n))"
)
_DIGITS_SQL = "regexp_replace(span.value, '[^0-9]+', '')"
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"

# The possessive quantifiers and lookbehinds do not change what matches. They prevent stack
# overflows and quadratic time in Java's regex engine on very long runs of digits or letters.
PII_RULES = (
    _PiiRule(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    _PiiRule(
        "ip",
        ".",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(span.value, '[.]'), part -> nvl(try_cast(part AS INT) <= 255, false))",
    ),
    _PiiRule(
        "card",
        "",
        r"[0-9](?:[ -]?[0-9])++",
        let(
            "digits",
            _DIGITS_SQL,
            f"length(digits) BETWEEN 14 AND 19 AND {_LUHN_SUM_SQL} % 10 = 0",
        ),
    ),
    _PiiRule(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS_SQL}) BETWEEN 10 AND 15",
    ),
)


def find_pii_spans(text: str) -> str:
    """Build SQL that returns the sorted spans of all PII types.

    Spans may overlap. A match that fails validation is not retried.
    """
    span_exprs = [
        f"if(contains({text}, '{rule.required}'), "
        f"filter({find_match_spans(text, _raw_string_literal(rule.pattern), rule.name, rank)}, span -> {rule.check}), "
        "array())"
        for rank, rule in enumerate(PII_RULES)
    ]
    return f"sort_array(concat({', '.join(span_exprs)}))"


def _raw_string_literal(pattern: str) -> str:
    return f"r'{pattern}'"
