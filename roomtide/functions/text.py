"""String helpers for case-insensitive comparison, whitespace, length limits and hashing."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    lower,
    octet_length,
    rtrim,
    sha2,
    substring,
    unhex,
    when,
)

from roomtide.functions.columns import ColumnOrName, as_column

# All Unicode whitespace characters; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_MAX_CASE_EXPANSION_LENGTH = 4


def equals_ignore_case(col: ColumnOrName, target: str) -> Column:
    """Check whether a string equals ``target``, ignoring case and without trimming.

    Short ASCII targets are expanded to an IN list of all case variants, which can be pushed down
    to a file scan or database.
    """
    if not target.isascii() or len(target) > _MAX_CASE_EXPANSION_LENGTH:
        return lower(col) == target.lower()
    case_variants = {
        "".join(chars) for chars in product(*zip(target.lower(), target.upper()))
    }
    return as_column(col).isin(sorted(case_variants))


def is_missing(col: ColumnOrName) -> Column:
    """Check whether a string is null or empty."""
    return as_column(col).isNull() | (as_column(col) == "")


def strip_white_space(col: ColumnOrName) -> Column:
    """Strip all leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return btrim(col, lit(WHITE_SPACE))


def exceeds_length(col: ColumnOrName, limit: int) -> Column:
    """Check whether a string is too long for ``varchar(limit)``, ignoring trailing spaces."""
    # The byte length check is cheap and short-circuits the character count for most values.
    text = as_column(col)
    return (
        text.isNotNull() & (octet_length(text) > limit) & (length(rtrim(text)) > limit)
    )


def trim_excess_padding(col: ColumnOrName, limit: int) -> Column:
    """Trim excess trailing spaces as ``varchar(limit)`` does; leave overlong values unchanged."""
    return when(exceeds_length(col, limit), as_column(col)).otherwise(
        substring(col, 1, limit)
    )


def sha256_digest(col: ColumnOrName) -> Column:
    """Compute a binary SHA-256 digest, so long strings can be compared without shuffling them."""
    return unhex(sha2(col, 256))
