"""Words of documents, taken from the UTF-8 bytes.

Two notions of a word are in use. *Plain* words are whatever stands between ASCII white space,
unchanged. *Folded* words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case; all other ASCII characters separate them. Working on bytes keeps both exact for every
script, because no byte of a multi-byte character is below 0x80.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Java regular expression of one plain word.
PLAIN_WORD = r"[^\x20\x09-\x0D]+"
#: And of what separates plain words.
SPACE = r"[\x20\x09-\x0D]+"

_KEPT = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_FOLD = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c in _KEPT else 0x20 for c in range(256))


def utf8(text: Column) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def plain_words(data: bytes) -> list[bytes]:
    return data.split()


def folded_words(data: bytes) -> list[bytes]:
    return data.translate(_FOLD).split()


def folded(data: bytes) -> bytes:
    """Lower-cased bytes with every separator as a space; offsets stay those of ``data``."""
    return data.translate(_FOLD)
