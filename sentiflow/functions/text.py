"""Text cleaning and tokenizing as Spark column expressions.

The cleaning chain runs in a fixed order and the order changes the result:
mentions are deleted first, then spaces trimmed, then links deleted, then
every character outside ``[a-zA-Z0-9 ]`` becomes a space.  Trimming before
the blanking step means ``"\\thi "`` cleans to ``" hi"``.  All steps are
built-in regular expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the cleaning chain, in the order they are applied.
MENTION_PATTERN = r"@[A-Za-z0-9]+"
URL_PATTERN = r"https?://[A-Za-z0-9./]+"
# Java looks up characters that are listed one by one in a table; ranges took ten times as long.
NON_ALNUM_PATTERN = f"[^{ascii_letters}{digits} ]"
NON_WORD_PATTERN = r"[^\w\s]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_mentions(c: Column | str) -> Column:
    """Delete ``@`` followed by ASCII letters and digits; ``_`` ends a mention."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, "")


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and U+00A0 stay."""
    return F.trim(_col(c))


def strip_urls(c: Column | str) -> Column:
    """Delete lower-case ``http://`` / ``https://`` links up to the first other character."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def blank_non_alnum(c: Column | str) -> Column:
    """Turn every code point outside ``[a-zA-Z0-9 ]`` into one space."""
    return F.regexp_replace(_col(c), NON_ALNUM_PATTERN, " ")


def strip_non_word(c: Column | str) -> Column:
    """Delete code points that are neither ASCII word characters nor ASCII white space."""
    return F.regexp_replace(_col(c), NON_WORD_PATTERN, "")


def clean_text(c: Column | str) -> Column:
    """The full cleaning chain; keeps case, null stays null.

    The last step of the original chain (``strip_non_word``) can match
    nothing after ``blank_non_alnum`` and is left out.
    """
    return blank_non_alnum(strip_urls(trim_spaces(strip_mentions(c))))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def tokenize(c: Column | str, keep_empty: bool = False) -> Column:
    """Lower-case and split at every white-space character.

    With ``keep_empty=True`` this is the split rule of Spark ML's
    ``Tokenizer``: runs of separators give empty tokens, trailing empty tokens
    are dropped, ``""`` gives ``[""]`` and a text of only separators gives
    ``[]``.  By default empty tokens are removed altogether.
    """
    lowered = F.lower(_col(c))
    if not keep_empty:
        return F.filter(F.split(lowered, r"\s", -1), lambda t: t != "")

    def java_split(text: Column) -> Column:
        return F.when(text == "", F.array(F.lit(""))).otherwise(
            _let(F.regexp_replace(text, r"\s+$", ""),
                 lambda s: F.when(s == "", F.array().cast("array<string>"))
                 .otherwise(F.split(s, r"\s", -1))))

    return _let(lowered, java_split)
