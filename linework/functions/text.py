"""Column expressions for tokens, identifiers, strict integers and file names.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, LF, CR and form feed. Every other character, including
# no-break, ideographic and zero-width spaces and vertical tab, belongs to a token.
SEPARATOR_PATTERN = "[ \\t\\n\\r\\f]+"

# An identifier is a maximal run of ASCII letters, digits and underscores whose first
# character is an ASCII capital. Any other character, non-ASCII ones included, ends a run.
IDENTIFIER_PATTERN = "(?<![A-Za-z0-9_])[A-Z][A-Za-z0-9_]*"

# A strict int is an optional sign and ASCII digits, nothing else (range checked apart).
STRICT_INT_PATTERN = "\\A[+-]?[0-9]+\\z"

# A whole token of a line that is shaped like a strict int: it is neither preceded nor
# followed by a token character.
STRICT_INT_TOKEN_PATTERN = "(?<![^ \\t\\n\\r\\f])[+-]?[0-9]+(?![^ \\t\\n\\r\\f])"

# A token followed by a token shaped like a strict int; group 1 is the first token and
# group 2 the second. Successive matches are successive pairs of tokens only while
# every second token is int-shaped, which the number of matches reveals. Matches start
# only where a token does and never give characters back, so long tokens take linear time.
TOKEN_INT_PAIR_PATTERN = (
    "(?<![^ \\t\\n\\r\\f])([^ \\t\\n\\r\\f]++)[ \\t\\n\\r\\f]++([+-]?[0-9]++)(?![^ \\t\\n\\r\\f])"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Array of the white-space-delimited tokens of a line, never holding an empty token.

    NULL for a NULL line; an empty array for an empty or blank line.
    """
    return F.array_remove(F.split(_col(line), SEPARATOR_PATTERN), "")


def identifiers(line: Column | str) -> Column:
    """Array of the capitalised ASCII identifiers of a source line, in order."""
    return F.regexp_extract_all(_col(line), F.lit(IDENTIFIER_PATTERN), 0)


def strict_int(text: Column | str) -> Column:
    """The 32-bit int written by ``text``, or NULL unless it is a strict int.

    A strict int is an optional ``+`` or ``-`` followed by ASCII digits only, with no
    white space, in the range -2147483648 to 2147483647. ``+9`` is 9, ``007`` is 7.
    """
    c = _col(text)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast("int"))


def is_strict_int(text: Column | str) -> Column:
    """True when ``text`` is a strict int (see :func:`strict_int`), False otherwise."""
    return F.coalesce(strict_int(text).isNotNull(), F.lit(False))


def file_name(path: Column | str) -> Column:
    """The last segment of a slash-separated path: the document name of a line."""
    return F.substring_index(_col(path), "/", -1)


def decoded_file_name(encoded_name: Column | str) -> Column:
    """Decode the percent-encoded file name that Spark's ``_metadata.file_name`` reports.

    ``+`` is escaped first, because URL decoding would turn it into a space.
    """
    return F.url_decode(F.replace(_col(encoded_name), F.lit("+"), F.lit("%2B")))


def key_value_line(key: Column | str, value: Column | str) -> Column:
    """``key<TAB>value``; an empty value keeps the tab and a NULL value leaves the key alone."""
    return F.concat_ws("\t", _col(key).cast("string"), _col(value).cast("string"))


def fail_unless(ok: Column, message: Column) -> Column:
    """A predicate that is true where ``ok`` holds and raises ``message`` elsewhere."""
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message))
