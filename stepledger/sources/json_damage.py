"""Diagnose a corrupt export body and recover the complete chart entries from its well-formed JSON prefix.

Spark's parser only reports that a body failed to parse. This helper runs inside a task on those few bodies.
"""

import json
import re

_CHARACTERS = (
    r""""[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*"""
)
_INTEGER = r"-?(?:0|[1-9][0-9]*)"
_SCALAR = rf"{_INTEGER}(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?![0-9.eE])|true|false|null"
_TOKEN = re.compile(rf'[ \t\r\n]*([{{}}\[\]:,]|{_CHARACTERS}"|{_SCALAR})')
# Partial tokens left when the input is truncated inside a string, or inside a number or literal.
_OPEN_STRING = re.compile(rf"{_CHARACTERS}(?:\\(?:u[0-9a-fA-F]{{0,3}})?)?")
_OPEN_SCALAR = re.compile(
    rf"-|{_INTEGER}(?:\.|(?:\.[0-9]+)?[eE][+-]?)|t(?:ru?)?|f(?:a(?:ls?)?)?|n(?:ul?)?"
)
_CLOSERS = {"{": "}", "[": "]"}


def diagnose_json(body: str | None) -> tuple[str, list[str]]:
    """Return an unreadable body's failure reason and the raw JSON of each complete object in top-level ``charts``.

    The reason is ``empty``, ``cut_short``, ``not_json``, ``no_charts`` or, if none of those apply, ``wrong_type``.
    Entries are recovered only for ``cut_short`` (truncated) and ``wrong_type`` bodies.
    """
    text = (body or "").removeprefix("\ufeff").lstrip(" \t\r\n")
    if not text:
        return "empty", []
    # Parser state: the stack of open brackets and the token kinds that are valid next.
    stack, expected_kinds = [], {"value"}
    top_level_key = None
    entries = None
    entry_start = 0
    position = 0
    while token := _TOKEN.match(text, position):
        first_char, position = token[1][0], token.end()
        kind = (
            first_char
            if first_char in "}]:,"
            else "key" if first_char == '"' and "key" in expected_kinds else "value"
        )
        if kind not in expected_kinds:
            return "not_json", []
        if kind in "}]":
            stack.pop()
        if kind == "key" and len(stack) == 1:
            top_level_key = json.loads(token[1])
        elif top_level_key == "charts" and kind == "value" and len(stack) == 1:
            entries = [] if first_char == "[" else None
        elif top_level_key == "charts" and stack == ["{", "["]:
            if first_char == "}":
                entries.append(text[entry_start:position])
            entry_start = token.start(1)
        if first_char in _CLOSERS:
            stack.append(first_char)
        expected_kinds = _expected_token_kinds(kind, first_char, stack)

    remainder = text[position:].lstrip(" \t\r\n")
    if not stack and not remainder:
        return ("no_charts", []) if entries is None else ("wrong_type", entries)
    is_valid_prefix = (
        not remainder
        or (expected_kinds & {"key", "value"} and _OPEN_STRING.fullmatch(remainder))
        or ("value" in expected_kinds and _OPEN_SCALAR.fullmatch(remainder))
    )
    return (
        ("cut_short", entries or [])
        if stack[:1] == ["{"] and is_valid_prefix
        else ("not_json", [])
    )


def _expected_token_kinds(kind: str, mark: str, stack: list[str]) -> set[str]:
    if not stack:
        return set()
    item_kind = "key" if stack[-1] == "{" else "value"
    closing_bracket = _CLOSERS[stack[-1]]
    if mark in _CLOSERS:
        return {item_kind, closing_bracket}
    return {"key": {":"}, ":": {"value"}, ",": {item_kind}}.get(
        kind, {",", closing_bracket}
    )
