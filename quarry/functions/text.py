"""Column expressions for splitting text into tokens and terms.

Two token definitions are used throughout the library:

* a *token* is a maximal run of characters other than space, tab, LF, CR and
  form feed (vertical tab and no-break space are not delimiters);
* a *term* additionally splits on the 32 ASCII punctuation marks.

Both keep case, Unicode letters and non-ASCII marks byte for byte.  The
patterns are Java regular expressions evaluated inside the JVM, so every
expression here stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiters of a whitespace token: space, tab, LF, CR, form feed.
TOKEN_DELIMITERS = r"[ \t\n\r\f]+"
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Delimiters of a term: the token delimiters plus the 32 ASCII punctuation
# marks !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ (Java's \p{Punct} is ASCII-only).
TERM_DELIMITERS = r"[ \t\n\r\f\p{Punct}]+"
TERM_PATTERN = r"[^ \t\n\r\f\p{Punct}]+"

# White space of a hand-kept word list: also vertical tab.
WORD_LIST_DELIMITERS = r"[ \t\n\r\f\x0B]+"


def _split_nonempty(text: Column, delimiters: str) -> Column:
    parts = F.split(text, delimiters)
    return F.filter(parts, lambda t: t != F.lit(""))


def tokens(text: Column) -> Column:
    """Array of the whitespace tokens of ``text``, in order."""
    return _split_nonempty(text, TOKEN_DELIMITERS)


def terms(text: Column) -> Column:
    """Array of the terms of ``text`` (split on white space and ASCII punctuation)."""
    return _split_nonempty(text, TERM_DELIMITERS)


def word_list(text: Column) -> Column:
    """Array of the words of a whitespace-separated word list line."""
    return _split_nonempty(text, WORD_LIST_DELIMITERS)


def token_count(text: Column) -> Column:
    """Number of whitespace tokens in ``text`` without building an array."""
    return F.regexp_count(text, F.lit(TOKEN_PATTERN))


def term_count(text: Column) -> Column:
    """Number of terms in ``text`` without building an array."""
    return F.regexp_count(text, F.lit(TERM_PATTERN))


def base_name(path: Column) -> Column:
    """The part of a path after its last '/', the document id of a file."""
    return F.substring_index(path, "/", -1)
