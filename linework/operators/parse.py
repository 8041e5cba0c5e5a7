"""Parsers that turn line records into typed rows, and the matching validators.

Each parser classifies every line as valid or malformed with one expression, so the
parser and its validator can never disagree: ``validate_*`` returns exactly the rows
that ``parse_*`` drops. ``on_error`` is ``"drop"`` (malformed lines yield nothing) or
``"fail"`` (the first malformed line raises).

Tokens are maximal runs of characters other than space, tab, LF, CR and form feed.
A strict int is an optional sign and ASCII digits, in the 32-bit range.

A line's tokens are computed once, in a projection, and rows are emitted by a generator
(``inline`` of a zero- or one-element array). A plain ``where`` on the validity would be
pushed below that projection, and the tokenizer inlined into every use in it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions import (
    STRICT_INT_TOKEN_PATTERN,
    TOKEN_INT_PAIR_PATTERN,
    fail_unless,
    strict_int,
    tokens,
)

ON_ERROR = ("drop", "fail")
TOKENS = "_t"


def _keep(df: DataFrame, keep: Sequence[str] | None, line: str) -> list[str]:
    if keep is None:
        return [c for c in df.columns if c != line]
    return list(keep)


def _with_tokens(df: DataFrame, line: str) -> DataFrame:
    return df.select(*df.columns, tokens(line).alias(TOKENS))


def _accept(ok: Column, on_error: str, line: str, what: str) -> Column:
    if on_error == "drop":
        return ok
    if on_error == "fail":
        message = F.concat(
            F.lit(f"malformed {what}: "), F.coalesce(F.col(line), F.lit("NULL"))
        )
        return fail_unless(ok, message)
    raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")


def _emit(df: DataFrame, condition: Column, rows: Column) -> DataFrame:
    """One output row per element of ``rows`` where ``condition`` holds, none elsewhere."""
    return df.select(F.inline(F.when(condition, rows)))


def _malformed(df: DataFrame, columns: Sequence[str], bad: Column) -> DataFrame:
    return _emit(df, bad, F.array(F.struct(*columns)))


def _nonblank() -> Column:
    return F.coalesce(F.size(TOKENS) > 0, F.lit(False))


# -- name/score pairs ---------------------------------------------------------------

_NAMES = "_n"
_SCORES = "_s"


def _with_score_pairs(df: DataFrame, line: str) -> DataFrame:
    """Add the tokens, and the name and score of every (token, int-shaped token) match.

    Scores are cast to int, so an out-of-range score reads as NULL.
    """
    pair = F.lit(TOKEN_INT_PAIR_PATTERN)
    names = F.regexp_extract_all(F.col(line), pair, 1)
    scores = F.regexp_extract_all(F.col(line), pair, 2).try_cast("array<int>")
    return df.select(
        *df.columns, tokens(line).alias(TOKENS), names.alias(_NAMES), scores.alias(_SCORES)
    )


def _no_nulls(ints: Column) -> Column:
    # Digits and signs never hold an "x", so only a NULL element can put one there.
    return ~F.array_join(ints, ",", "x").contains("x")


def _scores_ok() -> Column:
    # The pairs found cover every token exactly when there are half as many as tokens.
    covered = F.size(_NAMES) * 2 == F.size(TOKENS)
    return F.coalesce(covered & _no_nulls(F.col(_SCORES)), F.lit(True))


def parse_scores(
    df: DataFrame,
    line: str = "line",
    keep: Sequence[str] | None = ("line_id",),
    on_error: str = "drop",
) -> DataFrame:
    """One row ``(*keep, name, score)`` per name/score pair of each valid line.

    A line is malformed if its token count is odd or a score token is not a strict
    int; a malformed line yields no pair at all. Blank and NULL lines yield nothing.
    """
    kept = _keep(df, keep, line)
    ok = _accept(_scores_ok(), on_error, line, "score line")
    pairs = F.arrays_zip(F.col(_NAMES), F.col(_SCORES))
    return _with_score_pairs(df, line).select(
        *kept, F.inline(F.when(ok, pairs)).alias("name", "score")
    )


def validate_score_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Malformed score lines, with all their columns unchanged."""
    return _malformed(_with_score_pairs(df, line), df.columns, ~_scores_ok())


# -- one int per line ---------------------------------------------------------------

_VALUE = "_v"


def _with_value(df: DataFrame, line: str) -> DataFrame:
    return df.select(*df.columns, strict_int(line).alias(_VALUE))


def _ints_ok(line: str) -> Column:
    c = F.col(line)
    return c.isNull() | (c == "") | F.col(_VALUE).isNotNull()


def parse_ints(
    df: DataFrame,
    line: str = "line",
    keep: Sequence[str] | None = ("line_id",),
    on_error: str = "drop",
) -> DataFrame:
    """One row ``(*keep, value)`` per line that is a strict int.

    Empty and NULL lines are skipped. Lines are not trimmed, so any white space makes
    a line malformed, as do decimals, exponents, hex and non-ASCII digits.
    """
    kept = _keep(df, keep, line)
    ok = _accept(_ints_ok(line), on_error, line, "int line")
    row = F.struct(*[F.col(k) for k in kept], F.col(_VALUE).alias("value"))
    return _emit(_with_value(df, line), ok & F.col(_VALUE).isNotNull(), F.array(row))


def validate_number_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Lines that are neither NULL, empty nor a strict int, with all their columns."""
    return _malformed(_with_value(df, line), df.columns, ~_ints_ok(line))


# -- the first pair of a line -------------------------------------------------------


def _first_pair() -> tuple[Column, Column]:
    t = F.col(TOKENS)
    first = strict_int(F.get(t, 0))
    second = F.when(F.size(t) >= 2, strict_int(F.get(t, 1))).otherwise(F.lit(0))
    return first, second


def _first_pair_ok() -> Column:
    first, second = _first_pair()
    return ~_nonblank() | (first.isNotNull() & second.isNotNull())


def parse_first_pair(
    df: DataFrame,
    line: str = "line",
    keep: Sequence[str] | None = ("line_id",),
    on_error: str = "drop",
) -> DataFrame:
    """One row ``(*keep, first, second)`` per non-blank line, from its first two tokens.

    A missing second token reads as 0 and further tokens are ignored, whatever they
    hold; the first two must be strict ints.
    """
    kept = _keep(df, keep, line)
    first, second = _first_pair()
    ok = _accept(_first_pair_ok(), on_error, line, "pair line")
    row = F.struct(*[F.col(k) for k in kept], first.alias("first"), second.alias("second"))
    return _emit(_with_tokens(df, line), ok & _nonblank(), F.array(row))


def validate_first_pairs(df: DataFrame, line: str = "line") -> DataFrame:
    """Non-blank lines whose first or second token is not a strict int."""
    return _malformed(_with_tokens(df, line), df.columns, ~_first_pair_ok())


# -- the last pair of a line --------------------------------------------------------

_INTS = "_i"
_INT_SHAPED = "_k"


def _with_ints(df: DataFrame, line: str) -> DataFrame:
    """Add the tokens, the tokens cast to int and the number of int-shaped tokens."""
    t = tokens(line)
    shaped = F.size(F.regexp_extract_all(F.col(line), F.lit(STRICT_INT_TOKEN_PATTERN), 0))
    return df.select(
        *df.columns,
        t.alias(TOKENS),
        t.try_cast("array<int>").alias(_INTS),
        shaped.alias(_INT_SHAPED),
    )


def _last_pair_ok() -> Column:
    t = F.col(TOKENS)
    all_ints = (
        (F.size(t) % 2 == 0) & (F.col(_INT_SHAPED) == F.size(t)) & _no_nulls(F.col(_INTS))
    )
    return ~_nonblank() | all_ints


def parse_last_pair(
    df: DataFrame,
    line: str = "line",
    keep: Sequence[str] | None = ("line_id",),
    on_error: str = "drop",
) -> DataFrame:
    """One row ``(*keep, first, second)`` per valid line, from its last two tokens.

    A line is valid when its token count is even and every token is a strict int;
    only its last pair counts. Blank lines are skipped.
    """
    kept = _keep(df, keep, line)
    ints = F.col(_INTS)
    first = F.try_element_at(ints, F.lit(-2))
    second = F.try_element_at(ints, F.lit(-1))
    ok = _accept(_last_pair_ok(), on_error, line, "pair line")
    row = F.struct(*[F.col(k) for k in kept], first.alias("first"), second.alias("second"))
    return _emit(_with_ints(df, line), ok & _nonblank(), F.array(row))


def validate_last_pairs(df: DataFrame, line: str = "line") -> DataFrame:
    """Non-blank lines that are not an even-length list of strict ints."""
    return _malformed(_with_ints(df, line), df.columns, ~_last_pair_ok())
