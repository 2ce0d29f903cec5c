"""A chat template that delimits turns with control strings, and a parser that recovers the turns from its output."""

from __future__ import annotations

import re
from collections.abc import Sequence

CONTROL_STRINGS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")


def _control_prefix_pattern(backslashes: str) -> re.Pattern[str]:
    """Build a regex for a control string's first character plus ``backslashes``. More backslashes may follow."""
    return re.compile(
        "|".join(
            rf"{re.escape(marker[0])}{backslashes}(?=\\*{re.escape(marker[1:])})"
            for marker in CONTROL_STRINGS
        )
    )


_TO_ESCAPE = _control_prefix_pattern("")
_ESCAPED = _control_prefix_pattern(r"\\")
_TURN = re.compile(
    r"\[INST\](.*?)\[/INST\]|(?:\[ROLE\](.*?)\[/ROLE\])?(.*?)</s>", re.DOTALL
)


def escape(text: str) -> str:
    """Insert a backslash into each control string. Already escaped ones get another, so escaping is reversible."""
    return _TO_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(lambda match: match[0][0], text)


def instruction_template(turns: Sequence[tuple[str, str]]) -> str:
    """Render escaped ``(role, text)`` turns. Only roles other than user and assistant get an explicit role tag."""
    parts = ["<s>"]
    for role, text in turns:
        if role == "user":
            parts += "[INST]", text, "[/INST]"
        elif role == "assistant":
            parts += text, "</s>"
        else:
            parts += "[ROLE]", role, "[/ROLE]", text, "</s>"
    return "".join(parts)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse the original ``(role, text)`` turns from full or partial :func:`instruction_template` output."""
    turns = []
    for match in _TURN.finditer(formatted.removeprefix("<s>")):
        instruction, role, text = match.groups()
        if instruction is not None:
            role, text = "user", instruction
        turns.append(("assistant" if role is None else unescape(role), unescape(text)))
    return turns
