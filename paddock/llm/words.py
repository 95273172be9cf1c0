"""Words, lines and letter case as the corpus operators define them.

White space is exactly the ASCII set below, so no-break spaces and other
Unicode blanks belong to words. Only the letters A-Z are lower-cased.
"""

from __future__ import annotations

BLANKS = b" \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def utf8(text: str | None) -> bytes:
    """The text's bytes; none for a missing text."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")
