"""Column expressions for parsing and normalizing listing text, prices and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    expr,
    format_number,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    translate,
    trim,
    when,
)

# Strings that exports use for missing values. Matching is case- and whitespace-sensitive.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

ASCII_WHITESPACE = "\t\n\v\f\r "
# Every character with the Unicode property White_Space.
UNICODE_WHITESPACE = (
    ASCII_WHITESPACE
    + "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INFINITY_PATTERN = r"(?i)\A[+-]?inf(?:inity)?\z"
_INTEGER_PATTERN = r"\A([+-]?+[0-9]++)(?:\.0)?\z"
_TOKEN_PATTERN = r"[\p{L}\p{N}]++"
_NULL_MARKERS_SQL = "array({})".format(
    ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
)


def is_missing(text: Column) -> Column:
    """Return true for nulls, empty strings and ``NULL_MARKERS``."""
    return coalesce(array_contains(expr(_NULL_MARKERS_SQL), text), lit(True))


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and ``NULL_MARKERS`` with null."""
    return when(~is_missing(text), text)


def parse_price(text: Column) -> Column:
    """Parse text such as ``£1,200.00`` as a double, or return null if it is not numeric.

    The format is validated because a plain cast also accepts ``1d`` and ``nan``, and
    turns an overflow such as ``1e400`` into infinity.
    """
    cleaned = btrim(translate(text, "£,", ""), lit(ASCII_WHITESPACE))
    number = cleaned.try_cast("double")
    return when(
        (cleaned.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")))
        | cleaned.rlike(_INFINITY_PATTERN),
        number,
    )


def parse_label(text: Column) -> Column:
    """Parse text such as ``7``, ``+7`` or ``7.0`` as a 32-bit integer, and anything else as null."""
    return regexp_extract(
        btrim(text, lit(ASCII_WHITESPACE)), _INTEGER_PATTERN, 1
    ).try_cast("int")


def root_category(category: Column) -> Column:
    """Return the first segment of a category path, trimmed of whitespace."""
    return btrim(substring_index(category, "/", 1), lit(UNICODE_WHITESPACE))


def split_and_trim(text: Column, separator: str) -> Column:
    """Split on a separator regex into trimmed, non-empty parts, collapsing whitespace to single spaces."""
    normalized = regexp_replace(text, f"[{UNICODE_WHITESPACE}]++", " ")
    return array_remove(split(trim(normalized), f" ?{separator} ?"), "")


def tokens(text: Column) -> Column:
    """Tokenize into lowercase runs of Unicode letters and numbers, in order. Null gives an empty array."""
    # Extract tokens first, because lowercasing can add combining marks that would split them.
    words = concat_ws(" ", regexp_extract_all(text, lit(_TOKEN_PATTERN), 0))
    return array_remove(split(lower(words), " "), "")


def listing_text() -> Column:
    """Concatenate a listing's name and description into its searchable text."""
    return concat_ws(" ", "product_name", "product_description")


def file_stem(name: Column) -> Column:
    """Return a file name without its last extension."""
    return regexp_replace(name, r"\.[^.]*+\z", "")


def file_extension(name: Column) -> Column:
    """Return the lowercased text after the last dot, or null if there is no dot."""
    return when(name.contains("."), lower(substring_index(name, ".", -1)))


def plain_image_id(key: Column) -> Column:
    """Strip the ``('id',)`` wrapper that older exports put around image ids."""
    return regexp_replace(key, r"(?s)\A\('(.*)',\)\z", "$1")


def four_decimals(number: Column) -> Column:
    """Format a double to four decimal places, rounding its exact value half to even."""
    # The double nearest to 0.00005 is just above the midpoint, but the JVM formatter prints it as 0.0000.
    corrected = when(number == 0.00005, 0.0001).otherwise(number)
    return replace(format_number(corrected, 4), lit(","), lit(""))
