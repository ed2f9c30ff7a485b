"""A chat template that round-trips losslessly for any turn content."""

import re
from collections.abc import Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


# Opening and closing delimiters for the standard roles. Other roles are named in the turn header.
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_START = "<s>"
_ROLE = "[ROLE]"
_TEXT = "[/ROLE]"
_END = "[/TURN]"
CONTROL_STRINGS = (
    _START,
    _ROLE,
    _TEXT,
    _END,
    *(delimiter for pair in _ROLE_DELIMITERS.values() for delimiter in pair),
)

_CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_DELIMITER = {opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()}


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of each control string."""
    text = text.replace("\\", "\\\\")
    if "[" not in text and "<" not in text:
        return text
    return _CONTROL_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render(turns: Sequence[Turn]) -> str:
    """Render turns as a single string, e.g. ``<s>[INST]Hello[/INST][REPLY]Hi</s>``."""
    parts = [_START]
    for role, text in turns:
        opening, closing = _ROLE_DELIMITERS.get(role) or (
            f"{_ROLE}{escape(role)}{_TEXT}",
            _END,
        )
        parts += opening, escape(text), closing
    return "".join(parts)


def parse(formatted: str) -> list[Turn]:
    """Parse the output of :func:`render` back into the original turns."""
    parts = _CONTROL_PATTERN.split(formatted)
    turns, custom_role = [], ""
    for delimiter, content in zip(parts[1::2], parts[2::2]):
        if delimiter == _ROLE:
            custom_role = unescape(content)
        elif delimiter == _TEXT or delimiter in _ROLE_BY_DELIMITER:
            turns.append(
                Turn(_ROLE_BY_DELIMITER.get(delimiter, custom_role), unescape(content))
            )
    if render(turns) != formatted:
        raise ValueError("the text was not written by this template")
    return turns
