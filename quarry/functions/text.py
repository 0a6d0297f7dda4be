"""Tokenizers with the splitting rules of the JVM's ``String.split``.

``String.split`` keeps leading and inner empty pieces but drops trailing ones:
``" a  b  "`` split at single spaces gives ``["", "a", "", "b"]``, an empty
line gives one empty token and a line made only of separators gives none.
Spark's ``split`` keeps trailing empty pieces, so the trailing separators are
removed before splitting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters outside the ASCII word class [A-Za-z0-9_].
ASCII_NON_WORD = r"[^A-Za-z0-9_]+"
# Runs of characters that are not Unicode letters, decimal digits, marks or
# connector punctuation.
UNICODE_NON_WORD = r"[^\p{L}\p{Nd}\p{M}\p{Pc}]+"
SPACE = " "


def split_keep_leading(col: Column, separator: str) -> Column:
    """Array of pieces of ``col`` between matches of ``separator``: one character or class, or a run of it.

    Trailing separators are looked for from the start of a run only, so long runs take linear time.
    """
    one = separator.removesuffix("+")
    trailing = f"(?<!{one}){one}++\\z"
    stripped = F.regexp_replace(col, trailing, "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator, -1))
    )


def _without_empty(tokens: Column, drop_empty: bool) -> Column:
    return F.filter(tokens, lambda t: t != "") if drop_empty else tokens


def space_tokens(col: Column, drop_empty: bool = False) -> Column:
    """Pieces between single space characters; case and punctuation kept.

    With ``drop_empty`` the empty pieces are left out.
    """
    return _without_empty(split_keep_leading(col, SPACE), drop_empty)


def word_tokens(col: Column, unicode: bool = False, drop_empty: bool = False) -> Column:
    """Lower-cased pieces between runs of non-word characters.

    With ``unicode=False`` the word class is ASCII, so accented letters split
    words ('Niterói' gives 'niter' and 'i'); with ``unicode=True`` letters,
    digits, marks and connector punctuation of every script are word characters.
    With ``drop_empty`` the empty pieces are left out.
    """
    pattern = UNICODE_NON_WORD if unicode else ASCII_NON_WORD
    return _without_empty(F.transform(split_keep_leading(col, pattern), lambda t: F.lower(t)), drop_empty)


def hashtags(text: Column, min_length: int = 1, lowercase: bool = True) -> Column:
    """Space-separated tokens of ``text`` that start with '#'.

    ``min_length=2`` drops the bare '#'; punctuation stays on the tag.
    """
    tags = F.filter(
        space_tokens(text),
        lambda t: t.startswith("#") & (F.length(t) >= F.lit(min_length)),
    )
    return F.transform(tags, lambda t: F.lower(t)) if lowercase else tags


def field(line: Column, separator: str, index: int) -> Column:
    """Field ``index`` (0-based) of a delimited line; '' when the line is shorter."""
    return F.split_part(line, F.lit(separator), F.lit(index + 1))


def first_token(line: Column, separator: str = " ") -> Column:
    """Text before the first separator, or the whole line when there is none."""
    return F.substring_index(line, separator, 1)
