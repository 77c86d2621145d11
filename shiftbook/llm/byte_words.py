"""Lower-cased words straight from UTF-8 bytes: runs of letters and digits.

Only A-Z are lower-cased. ASCII control characters, blanks and punctuation
separate words; every character beyond ASCII is a part of one.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

#: What each byte becomes: a lower-case letter, itself, or a blank.
LOWER_OR_BLANK = bytes(
    b if b > 127 or chr(b) in string.digits + string.ascii_lowercase else b + 32 if chr(b) in string.ascii_uppercase else 32
    for b in range(256)
)
#: Bytes of a text split at once.
BLOCK = 1 << 22


def word_blocks(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a whole text in order, in lists of bounded size; a null text has none."""
    blanked = (text or b"").translate(LOWER_OR_BLANK)
    begin = 0
    while begin < len(blanked):
        end = blanked.find(b" ", begin + BLOCK)
        end = len(blanked) if end < 0 else end
        yield blanked[begin:end].split()
        begin = end
