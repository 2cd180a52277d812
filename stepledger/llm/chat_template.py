"""A chat template that round-trips losslessly, implemented as column expressions."""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+241B (SYMBOL FOR ESCAPE). An escape sequence is this character, the token's index in the template, and a semicolon.
_ESCAPE = "␛"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    These delimiters and the ``reserved`` strings, which a tokenizer may also treat as control tokens, are
    escaped in roles and text, so a message cannot close its own turn or inject a new one.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")

    def __post_init__(self):
        # Require brackets at both ends and nowhere else, so tokens cannot overlap each other or an escape sequence.
        for token in self._escaped[1:]:
            if not re.fullmatch(rf"[<\[][^<>\[\]{_ESCAPE}]+[>\]]", token):
                raise ValueError(
                    f"a control string must look like <name> or [name], not {token!r}"
                )
        if len(set(self._escaped)) < len(self._escaped):
            raise ValueError("control strings must differ from each other")

    @property
    def _escaped(self) -> tuple[str, ...]:
        return (_ESCAPE, self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def _codes(self) -> list[tuple[Column, Column]]:
        return [
            (F.lit(token), F.lit(f"{_ESCAPE}{index};"))
            for index, token in enumerate(self._escaped)
        ]

    def escape(self, text: Column) -> Column:
        """The text without control strings; null counts as empty."""
        return reduce(
            lambda acc, pair: F.replace(acc, *pair),
            self._codes(),
            F.coalesce(text, F.lit("")),
        )

    def unescape(self, text: Column) -> Column:
        """Restore the control tokens replaced by ``escape``."""
        return reduce(
            lambda acc, pair: F.replace(acc, *pair[::-1]), reversed(self._codes()), text
        )

    def header(self, role: Column) -> Column:
        """Build the prefix that precedes a turn's text."""
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def read_turns(self, conversation: Column) -> Column:
        """Parse a formatted conversation into an array of ``(role, text)`` structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.role_end, 1),
                F.lit(len(self.turn_start) + 1),
            )
            text = F.substring_index(turn, self.role_end, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(conversation, re.escape(self.turn_end)), ""),
            parse_turn,
        )

    def read_spans(self, conversation: Column, spans: Column) -> Column:
        """Extract the given spans from a formatted conversation, then concatenate and unescape them."""
        parts = F.transform(
            spans,
            lambda span: F.substr(
                conversation, span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return self.unescape(F.array_join(parts, ""))
