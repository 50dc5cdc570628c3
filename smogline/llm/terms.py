"""Split UTF-8 texts into terms: runs of letters, or of letters and digits."""

from __future__ import annotations

import string
from collections.abc import Iterator

MOST_BYTES = 4_000_000  # of a text that are split at once


def kept(signs: str) -> bytes:
    """A translation table that keeps these ASCII signs and all others beyond ASCII, with A-Z as a-z, and makes the rest spaces."""
    return bytes(b if b >= 0x80 or chr(b) in signs else 0x20 for b in (ord(chr(b).lower()) if b < 0x80 else b for b in range(256)))


LETTERS = kept(string.ascii_lowercase)
LETTERS_AND_DIGITS = kept(string.ascii_lowercase + string.digits)


def terms(text: bytes | None, table: bytes) -> Iterator[list[bytes]]:
    """All terms of a text in order, a few megabytes at a time; none for a missing text."""
    text, at = (text or b"").translate(table), 0
    while len(text) - at > MOST_BYTES:
        end = text.rfind(b" ", at, at + MOST_BYTES)
        end = end if end > at else text.find(b" ", at + MOST_BYTES)
        if end < 0:
            break
        yield text[at:end].split()
        at = end
    yield text[at:].split()
