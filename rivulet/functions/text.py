"""Tokenizers for free text, as column expressions (``split`` with regular expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space (Java \s: space, tab, new line, vertical tab, form feed, carriage return).
WHITE_SPACE = r"\s+"
# Runs of anything but ASCII letters, digits and underscore (Java \W, ASCII only).
NON_WORD = r"[^A-Za-z0-9_]+"


def _drop_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda x: x != "")


def ws_lower_tokens(text: Column) -> Column:
    """Lower-cased (full Unicode), split on runs of white space, empty tokens dropped."""
    return _drop_empty(F.split(F.lower(text), WHITE_SPACE, -1))


def nonword_tokens(text: Column) -> Column:
    """Lower-cased, split on runs of non-word characters (so accented letters split), empties dropped."""
    return _drop_empty(F.split(F.lower(text), NON_WORD, -1))


def split_tokens(text: Column, separator: str) -> Column:
    """What stands between the matches of ``separator``. A leading separator gives an empty token, and so does an
    empty text; empty tokens at the end go, so a text of separators only has none."""
    trimmed = F.regexp_replace(text, f"(?:{separator})$", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, separator, -1))
    )


TOKENIZERS = {
    "ws": lambda text: split_tokens(text, WHITE_SPACE),
    "ws_lower": ws_lower_tokens,
    "nonword": lambda text: split_tokens(F.lower(text), NON_WORD),
}
