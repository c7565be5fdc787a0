"""An instruct-style chat template whose output can be parsed back losslessly."""

import re
from collections.abc import Sequence
from typing import NamedTuple

BOS_TOKEN = "<s>"

# Opening and closing delimiters per role. Other roles have their name written into the turn.
_ROLE_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ROLE = "[ROLE]"
_TURN = "[TURN]"
_TURN_END = "[/TURN]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *sum(_ROLE_DELIMITERS.values(), ()),
    _ROLE,
    _TURN,
    _TURN_END,
)

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_ESCAPE_PATTERN = re.compile(rf"\\|{_CONTROL_PATTERN}")
_CONTROL_SPLIT_PATTERN = re.compile(f"({_CONTROL_PATTERN})")
_UNESCAPE_PATTERN = re.compile(r"\\(.)")


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


def render_instruct(turns: Sequence[Turn]) -> str:
    """Wrap each turn in its delimiters, escaping roles and texts to prevent delimiter injection."""
    parts = [BOS_TOKEN]
    for role, text in turns:
        opening, closing = _ROLE_DELIMITERS.get(role) or (
            _ROLE + escape(role) + _TURN,
            _TURN_END,
        )
        parts += [opening, escape(text), closing]
    return "".join(parts)


def parse_instruct(formatted: str) -> list[Turn]:
    """Parse a rendered conversation, or any sequence of complete turns from it, into turns."""
    roles = {opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()}
    _, *parts = _CONTROL_SPLIT_PATTERN.split(formatted)
    turns = []
    for delimiter, content in zip(parts[::2], parts[1::2]):
        if delimiter == _ROLE:
            roles[_TURN] = unescape(content)
        elif delimiter in roles:
            turns.append(Turn(roles[delimiter], unescape(content)))
    return turns


def escape(text: str) -> str:
    """Double backslashes and insert one after the first character of each control string."""
    return _ESCAPE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Reverse ``escape`` to restore the original text."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)
