"""Column expressions that parse one line of a per-movie rating file.

A rating file is named like ``mv_0000001.txt``; characters 4 to 10 of the name
are the movie (item) id.  Its first line is a ``<id>:`` header and every other
line reads ``user_id,rating,yyyy-mm-dd``.  Trailing commas are ignored, so a
line is valid when exactly three comma fields remain and the second one, with
white space trimmed, is a finite decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shortest file name that carries a 7-character item id at characters 4 to 10.
MIN_NAME_LENGTH = 10

# A finite decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
HEADER_PATTERN = r"^[0-9]+:\z"
BLANK_PATTERN = r"^\s*\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Rejection reasons, in the order in which they are tested.
REASONS = ("file_name", "blank", "header", "field_count", "rating")


def item_id(file_name: Column) -> Column:
    """Characters 4 to 10 of the file name, or NULL when the name is too short."""
    return F.when(F.length(file_name) >= MIN_NAME_LENGTH, F.substring(file_name, 4, 7))


def fields(text: Column) -> Column:
    """The comma fields of a line after its trailing commas are removed."""
    return F.split(F.regexp_replace(text, r",+\z", ""), ",", -1)


def trim_space(s: Column) -> Column:
    """``s`` without leading and trailing white space of any kind."""
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def parse_date(s: Column) -> Column:
    """``s`` as a DATE when it is exactly a valid ``yyyy-mm-dd`` date, else NULL."""
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


# A valid line in one pattern: three comma fields once trailing commas are
# dropped (so the third is not empty), the second a decimal number inside
# optional white space.  Groups: user, rating text, date text.
VALID_PATTERN = (
    r"^([^,]*),\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*,([^,]+),*\z"
)


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def parsed(file_name: Column, text: Column) -> Column:
    """A struct with the fields of a valid rating line, or NULL for any other line.

    Fields: ``item_id``, ``user_id`` (field 1 verbatim), ``rating`` (field 2
    as a double) and ``date_text`` (field 3).  One anchored pattern decides
    validity, so the common case costs a single regular expression match.
    """
    item = item_id(file_name)
    # At most four parts, so the third never holds a comma.
    parts = F.split(text, ",", 4)
    rating = trim_space(F.get(parts, 1)).try_cast("double")
    ok = item.isNotNull() & text.rlike(VALID_PATTERN) & _finite(rating)
    return F.when(
        ok,
        F.struct(
            item.alias("item_id"),
            F.get(parts, 0).alias("user_id"),
            rating.alias("rating"),
            F.get(parts, 2).alias("date_text"),
        ),
    )


def rejection_reason(file_name: Column, text: Column) -> Column:
    """Why a line yields no rating: the first of ``REASONS`` that applies, else NULL."""
    parts = fields(text)
    rating = trim_space(F.get(parts, 1))
    number = rating.try_cast("double")
    is_number = rating.rlike(NUMBER_PATTERN) & _finite(number)
    return (
        F.when(item_id(file_name).isNull(), F.lit("file_name"))
        .when(text.rlike(BLANK_PATTERN), F.lit("blank"))
        .when(text.rlike(HEADER_PATTERN), F.lit("header"))
        .when(F.size(parts) != 3, F.lit("field_count"))
        .when(~F.coalesce(is_number, F.lit(False)), F.lit("rating"))
    )
