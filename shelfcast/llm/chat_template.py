"""Format and parse chat turns using ChatML markup."""

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Per-turn overhead: one special token for each marker, plus the trailing newline.
MARKUP_TOKENS = 3

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    r"""Escape marker prefixes by adding a backslash to every ``<|``, ``<\|``, ``<\\|``, etc."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def turn_body(role: str, text: str) -> str:
    """Build the content between turn markers: percent-encoded role, newline and escaped text."""
    return f"{quote(role)}\n{escape(text)}"


def marked(body: str) -> str:
    return f"{TURN_START}{body}{TURN_END}\n"


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse formatted text into the original ``(role, text)`` pairs."""
    return (
        (unquote(match[1]), unescape(match[2]))
        for match in _TURN_PATTERN.finditer(formatted)
    )
