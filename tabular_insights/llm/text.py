"""Column expressions shared by the text operators.

A word is a maximal run of characters other than the six ASCII white-space
characters; offsets and lengths count code points, as Spark's string
functions do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def whole(text: Column) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def replace_each(text: Column, characters: str, by: str) -> Column:
    """The text with each of the given characters replaced."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def pieces(text: Column) -> Column:
    """The text cut at every white-space character; neighbours leave empty pieces between them."""
    return F.split(replace_each(text, WHITE_SPACE[1:], " "), " ")


def words(text: Column) -> Column:
    """Array of the text's words."""
    return F.array_remove(pieces(text), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def spaced_words(text: Column) -> Column:
    """Array of the text's words, each with the white space after it."""
    ahead = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
    return F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), ahead)


def word_slice(spaced: Column, first: Column, n: Column) -> Column:
    """The text of ``n`` of the spaced words from number ``first`` (from 0) on."""
    return F.array_join(F.slice(spaced, first.cast("int") + 1, n.cast("int")), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` reads it.

    Inside a lambda a column expression is evaluated again for every element;
    binding it to a lambda variable first keeps array work linear.
    """
    return F.transform(F.array(value), body).getItem(0)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def number_array(values, kind: str) -> Column:
    """An array column holding the given numbers.

    The numbers travel as one string, which the optimizer folds into a single
    constant; thousands of literal expressions would slow planning instead.
    """
    values = list(values)
    if not values:
        return F.array().cast(f"array<{kind}>")
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")
