"""Find candidate credentials. Patterns maximize recall; a random forest filters false positives.

Whitespace runs, names and values have no length limit. Quantifiers are possessive and match only
from the start of a run, so text of any length is scanned in linear time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

# Matches every text that contains a candidate, and is much cheaper than the full patterns.
PREFILTER_PATTERN = "[0-9:=]|<-|PRIVATE KEY"

# Keywords that mark a name as sensitive, assignment and comparison operators, and quote styles.
_SECRET_KEYWORDS = (
    r"(?i:(?:secret|token|pass(?:w(?:or)?d|phrase)|pwd|key|credential)s?)(?![a-z])"
)
_OPERATORS = (":=", "=>", "<-", "===", "==", "=", ":")
_QUOTES = ('"""', "'''", '"', "'", "`")

_NAME = r"[\w.-]"
_OPAQUE = "[A-Za-z0-9+/_-]"
_BLANKS = r"[ \t]*+"
_TYPE_ANNOTATION = rf"""(?::{_BLANKS}\w++{_BLANKS}(?=={_BLANKS}["'`]))?"""
_ASSIGNMENT = re.compile(
    rf"""(?<!{_NAME})(?={_NAME}*?{_SECRET_KEYWORDS}){_NAME}++["'`]?\]?{_BLANKS}{_TYPE_ANNOTATION}"""
    rf"(?:{'|'.join(_OPERATORS)})(?:\s*+[bru]?(?P<quote>{'|'.join(_QUOTES)})|{_BLANKS})"
)
_VALUE_PATTERNS = {
    # An unquoted value continues past commas and semicolons unless another assignment follows.
    None: re.compile(rf"""(?:[^\s"'`,;]++|[,;]++(?=[^\s"'`])(?!{_NAME}++[:=]))*+"""),
    **{
        q: re.compile(rf"(?s:[^\\{q[0]}]++|\\.|(?!{q}){q[0]})*+")
        for q in _QUOTES
        if len(q) > 1
    },
    **{
        q: re.compile(rf"(?:[^\\{q}\r\n]++|\\.?|{q}{q})*+")
        for q in _QUOTES
        if len(q) == 1
    },
}
_PATTERNS_BY_KIND = {
    "url": re.compile(r"://[^\s:/@]*+:([^\s/@]++(?:@[^\s/@]++(?=@))*+)@"),
    "private_key": re.compile(
        r"PRIVATE KEY(?: BLOCK)?-----\s*+((?:[^-]++|-(?!----))++)-----END"
    ),
    "opaque": re.compile(
        rf"(?<!{_OPAQUE})(?={_OPAQUE}{{16}})(?={_OPAQUE}*?[0-9])(?={_OPAQUE}*?[A-Za-z])"
        rf"({_OPAQUE}++={{0,2}})"
    ),
}


def find_candidate_spans(text: str) -> list[tuple[int, int, str]]:
    """Return sorted ``(start, end, kind)`` candidates, in code points with an exclusive end.

    ``assigned`` is a value assigned to a name containing a secret keyword. A quoted value extends
    to its closing quote, skipping escaped and doubled quotes, or to the end of the line if
    unterminated; triple-quoted values may span lines. ``url`` is the password in a URL,
    ``private_key`` is the body of an ASCII-armoured key, and ``opaque`` is a token of 16 or more
    characters containing both letters and digits.

    Each kind is searched independently, so a harmless value cannot hide a key nested in it. A span
    that matches several kinds gets the first one listed above.
    """
    kind_by_span = dict.fromkeys(_find_assigned_value_spans(text), "assigned")
    for kind, pattern in _PATTERNS_BY_KIND.items():
        for match in pattern.finditer(text):
            kind_by_span.setdefault(match.span(1), kind)
    return sorted((*span, kind) for span, kind in kind_by_span.items())


def _find_assigned_value_spans(text: str) -> Iterator[tuple[int, int]]:
    position = 0
    while assignment := _ASSIGNMENT.search(text, position):
        start, position = (
            _VALUE_PATTERNS[assignment["quote"]].match(text, assignment.end()).span()
        )
        if position > start:
            yield start, position
