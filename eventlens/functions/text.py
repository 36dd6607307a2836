"""Text columns: JVM-compatible trim and split, the tokenizer modes, UTF-8 decoding.

Log lines and word counts follow the semantics of the JVM string methods the
jobs were written against, which differ from Spark's built-ins in two places:

* ``String.trim`` strips every character up to U+0020 (spaces, tabs, control
  characters) at both ends; Spark's ``trim`` strips only spaces.
* ``String.split`` drops empty tokens at the end of the result, so a line of
  separators only gives no token while an empty line gives one empty token;
  Spark's ``split`` keeps trailing empty tokens.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.time import col_of

# Characters stripped by JVM trim: U+0000 to U+0020.
JVM_TRIM_CHARS = "".join(chr(i) for i in range(0x21))
# JVM \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = r"[ \t\n\x0B\f\r]"
# Word characters of the case-insensitive word count: ASCII letters, digits, '_'.
NON_WORD = r"[^a-z0-9_]+"

MODES = ("space", "space_nonempty", "trimmed_space", "whitespace", "comma", "word")


def jvm_trim(c: Column | str) -> Column:
    """Strip characters up to U+0020 at both ends."""
    return F.trim(col_of(c), F.lit(JVM_TRIM_CHARS))


def jvm_split(c: Column | str, separator: str, is_regex: bool = False) -> Column:
    """Split like ``String.split``: trailing empty tokens dropped, "" gives [""]."""
    text = col_of(c)
    pattern = separator if is_regex else re.escape(separator)
    stripped = F.regexp_replace(text, rf"(?:{pattern})+\z", "")
    parts = F.split(stripped, pattern, -1)
    return F.when(text == "", F.array(F.lit(""))) \
        .when(stripped == "", F.array().cast("array<string>")) \
        .otherwise(parts)


def drop_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != "")


def tokens(line: Column | str, mode: str) -> Column:
    """The tokens of ``line`` under one of the ``MODES``, as an array in line order.

    * ``space``: split on one space; leading and inner empty tokens kept.
    * ``space_nonempty``: the same without empty tokens.
    * ``trimmed_space``: JVM trim, then split on one space.
    * ``whitespace``: split on any JVM white-space character, empties dropped.
    * ``comma``: split on ``,``; leading and inner empty tokens kept.
    * ``word``: lower-case, split on runs of characters other than ASCII
      letters, digits and ``_``, empties dropped.
    """
    text = col_of(line)
    if mode == "space":
        return jvm_split(text, " ")
    if mode == "space_nonempty":
        return drop_empty(jvm_split(text, " "))
    if mode == "trimmed_space":
        return jvm_split(jvm_trim(text), " ")
    if mode == "whitespace":
        return drop_empty(F.split(text, WHITESPACE, -1))
    if mode == "comma":
        return jvm_split(text, ",")
    if mode == "word":
        return drop_empty(F.split(F.lower(text), NON_WORD, -1))
    raise ValueError(f"unknown tokenizer mode {mode!r}")


# UTF-8 characters of two to four bytes, each byte read as one Latin-1 character.
UTF8_CHARACTER = (r"[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
                  r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}")


def decode_utf8(b: Column | str) -> Column:
    """Bytes as text; each byte that is not part of a UTF-8 character becomes U+FFFD; null stays null.

    Only values that need it are repaired: in them, a mark on both sides tells a single
    byte from the characters.
    """
    data = col_of(b)
    marked = F.regexp_replace(F.decode(data, "ISO-8859-1"), f"({UTF8_CHARACTER})|([\\x80-\\xFF])", "$1\uFFFE$2\uFFFE")
    repaired = F.regexp_replace(marked, "\uFFFE[\\x80-\\xFF]\uFFFE", "\u00EF\u00BF\u00BD")
    repaired = F.decode(F.encode(F.replace(repaired, F.lit("\uFFFE"), F.lit("")), "ISO-8859-1"), "UTF-8")
    return F.when(is_utf8(data), data.cast("string")).otherwise(repaired)


def is_utf8(b: Column | str) -> Column:
    return F.is_valid_utf8(col_of(b).cast("string"))
