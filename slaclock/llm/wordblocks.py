"""Words of texts of any length, a bounded block at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_blocks(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``text`` between ASCII white space, in lists of about ``size`` bytes; no word is cut."""
    at = 0
    while at < len(text):
        end = at + size
        if end < len(text):
            space = SPACE.search(text, end)
            end = space.start() if space else len(text)
        yield text[at:end].split()
        at = end
