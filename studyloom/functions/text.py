"""Text normalisation. Trimming strips spaces only; tabs and non-breaking spaces are preserved."""

import string
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"

_LETTER = r"\p{javaLetterOrDigit}"
_WORD_SEPARATOR = "_ "
_WHITESPACE_RUN = r"[ \t\r\n\u00a0]+"


def trim_text(text: Column) -> Column:
    """Strip leading and trailing spaces, preserving case."""
    return F.trim(text)


def normalize_case(text: Column, case: Literal["upper", "lower"] = "upper") -> Column:
    """Trim ``text`` and convert it to upper or lower case using Unicode rules."""
    convert = {"upper": F.upper, "lower": F.lower}[case]
    return convert(F.trim(text))


def squeeze_whitespace(text: Column) -> Column:
    """Collapse consecutive spaces, tabs, line breaks and non-breaking spaces into one space."""
    return F.regexp_replace(text, _WHITESPACE_RUN, " ")


def title_case(text: Column) -> Column:
    """Capitalise each alphanumeric sequence: ``not_sent 2ND`` becomes ``Not_Sent 2nd``.

    The first character is upper-cased, so ``ßeta`` becomes ``SSeta``. Spark's ``initcap`` is twice
    as fast but only equivalent for ASCII. It splits words only on spaces, so a marker ending in a
    space is inserted after each non-space separator and removed afterwards. The marker cannot
    collide with the input, since underscores in the input are treated as separators too.
    """

    def capitalize_token(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(_LETTER), capitalized).otherwise(token)

    with_markers = F.regexp_replace(text, f"[^{_LETTER} ]", f"$0{_WORD_SEPARATOR}")
    ascii_title = F.replace(F.initcap(with_markers), F.lit(_WORD_SEPARATOR))
    tokens = F.regexp_extract_all(text, F.lit(f"{_LETTER}+|[^{_LETTER}]+"), 0)
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, ascii_title).otherwise(
        F.array_join(F.transform(tokens, capitalize_token), "")
    )


def extract_key(text: Column, separator: str = "#") -> Column:
    """Return the untrimmed second field of ``Prefix#key``, or ``''`` if there is no separator."""
    # Avoid ``split_part``, which would compile a regex for every row.
    second_field = F.substring_index(
        F.substring_index(text, separator, 2), separator, -1
    )
    return F.when(~text.contains(separator), "").otherwise(second_field)


def null_if_token(text: Column, tokens: Sequence[str]) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return F.when(~text.isin(*tokens), text)


def recode_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches using ``mapping``; replacements are not chained."""
    recoded = text
    for old, new in mapping.items():
        recoded = F.when(text == old, new).otherwise(recoded)
    return recoded


def replace_junk(text: Column, junk: Sequence[str], label: str = UNKNOWN) -> Column:
    """Trim and upper-case ``text``, replacing ``junk`` values (case-insensitive) with ``label``."""
    normalized = normalize_case(text)
    return F.when(normalized.isin(*(word.upper() for word in junk)), label).otherwise(
        normalized
    )


def text_shape(text: Column) -> Column:
    """Return a value's format pattern: ASCII digits become ``9`` and ASCII letters become ``A``."""
    replacements = "9" * len(string.digits) + "A" * len(string.ascii_letters)
    return F.translate(text, string.digits + string.ascii_letters, replacements)
