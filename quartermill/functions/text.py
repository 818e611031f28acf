"""Decoding and stripping of raw text."""

from pyspark.sql import Column
from pyspark.sql.functions import decode, regexp_replace, try_validate_utf8

# Every Latin-1 character that counts as white space, as the body of a character class.
WHITE_SPACE = r"\t-\r\x1c-\x20\x85\xa0"


def decode_latin1(content: Column) -> Column:
    """Text with one character per byte. No byte is an error."""
    return decode(content, "ISO-8859-1")


def decode_utf8(content: Column) -> Column:
    """The text of UTF-8 bytes, or null if they are not valid UTF-8."""
    return try_validate_utf8(content.cast("string"))


def strip(text: Column) -> Column:
    """Remove white space of every kind from both ends. ``trim`` removes only spaces."""
    return regexp_replace(text, rf"\A[{WHITE_SPACE}]++|[{WHITE_SPACE}]++\z", "")


def is_blank(text: Column) -> Column:
    """Whether the text is empty or all white space."""
    return ~(starts_with_printable_ascii(text) | text.rlike(f"[^{WHITE_SPACE}]"))


def starts_with_printable_ascii(text: Column) -> Column:
    """Whether the first character is printable ASCII: a cheap test that spares most texts a pattern."""
    return (text >= "!") & (text < "\x7f")
