"""String helpers. "Space" means U+0020; "whitespace" also includes tabs and no-break spaces."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{N}]+"

# Translation table from the extended Latin letters to their unaccented equivalents.
_ACCENTED = "".join(map(chr, range(0xC0, 0x250)))
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or all spaces."""
    return F.trim(text) == ""


def is_padded(text: Column, trailing: bool = True) -> Column:
    """Check whether non-blank text starts with a space or, if `trailing`, ends with one."""
    checked_text = text if trailing else F.rtrim(text)
    return ~is_blank(text) & (checked_text != F.trim(text))


def printed_length(value: Column) -> Column:
    """Return the value's string length, including any minus sign and excluding trailing spaces."""
    return F.length(F.rtrim(value.cast("string")))


def ascii_upper(code: Column) -> Column:
    """Uppercase ASCII letters. Unlike `upper`, this avoids loading Unicode case tables per JVM."""
    return F.translate(code, string.ascii_lowercase, string.ascii_uppercase)


def has_prefix(text: Column, prefix: str) -> Column:
    """Check whether the text starts with `prefix`, ignoring case."""
    return ascii_upper(F.substring(text, 1, len(prefix))) == prefix.upper()


def words(text: Column) -> Column:
    """Tokenize the text into lowercase runs of Unicode letters and numbers."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), lambda word: F.lower(word)
    )


def contains_word(text: Column, word: str) -> Column:
    """Check for a case-insensitive whole-word match: 'M' matches 'm/f' but not 'Male'."""
    return F.array_contains(words(text), F.lower(F.lit(word)))


def tidied(text: Column) -> Column:
    """Collapse each run of whitespace to one space and trim. Return null if blank."""
    return F.nullif(F.trim(F.regexp_replace(text, r"[\s\p{Z}]+", " ")), F.lit(""))


def letters_only(text: Column) -> Column:
    """Normalize a name to lowercase unaccented letters for matching. Return null if it has none."""
    unaccented = F.translate(F.lower(text), _ACCENTED, _UNACCENTED)
    return F.nullif(F.regexp_replace(unaccented, r"\P{L}+", ""), F.lit(""))
