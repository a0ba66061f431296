"""Column expressions that parse one line of a page-per-line wiki dump.

A page line starts with the escaped title tag, carries a non-empty title before
the first closing tag, and lists its links as ``[[target]]`` spans anywhere on
the line.  The dump escapes ``<`` and ``>`` without a trailing semicolon.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escaped opening and closing title tags as they appear in the dump.
TITLE_OPEN = "&lttitle&gt"
TITLE_CLOSE = "&lt/title&gt"

# A link: '[[', the shortest non-empty run of any characters, ']]'.
LINK_PATTERN = r"(?s)\[\[(.+?)\]\]"


def title(text: Column) -> Column:
    """The page title of a dump line, or NULL when it is not a page line.

    The title is everything between the leading opening tag and the first
    closing tag after it, and must be at least one character long.  No regular
    expression is used, so titles may hold any character, line separators
    included.
    """
    rest = F.substring(text, len(TITLE_OPEN) + 1, 1 << 30)
    close_at = F.locate(TITLE_CLOSE, rest)
    return F.when(
        text.startswith(TITLE_OPEN) & (close_at > 1),
        F.substring(rest, F.lit(1), close_at - 1),
    )


def body(text: Column) -> Column:
    """What follows the title of a page line, or NULL when the line is none."""
    start = len(TITLE_OPEN) + F.length(title(text)) + len(TITLE_CLOSE) + 1
    return F.substring(text, start, F.length(text))


def links(text: Column) -> Column:
    """Array of the link targets of a dump line, verbatim and in order."""
    return F.regexp_extract_all(text, F.lit(LINK_PATTERN), 1)


def is_empty_line(text: Column) -> Column:
    """True for a line with no characters at all; such lines are skipped."""
    return text == F.lit("")
