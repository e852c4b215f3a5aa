"""Parsing of delimited lines such as ``name,point,xp``.

A line is split on ``,`` with no quoting.  The first field is the name,
verbatim: no trimming, case change or Unicode normalization, and it may be
empty.  The next ``n_ints`` fields must be ASCII digits with an optional
leading ``+`` or ``-`` whose value fits a 32-bit signed integer; a space, a
decimal point, a non-ASCII digit or a trailing carriage return makes the line
invalid.  Later fields are ignored.

Every expression here is a built-in Spark expression, so parsing runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign, then ASCII digits only, up to the very end of
# the field (\z, so a trailing line break does not match).
INT_TEXT = r"^[+-]?[0-9]+\z"


def line_shape(n_ints: int) -> str:
    """One regular expression for the whole line: a comma-free name, then
    ``n_ints`` integer fields, then optionally more fields.  Checking the
    shape in one pass is cheaper than testing each split field in a filter."""
    return r"(?s)^[^,]*" + r",[+-]?[0-9]+" * n_ints + r"(,.*)?\z"


# Reasons a line is rejected, in the order they are checked.
REJECT_REASONS = ("null_value", "bad_utf8", "too_few_fields", "not_integer", "out_of_range")


def decode_utf8(value: Column) -> Column:
    """Binary payload as text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    """True when a binary payload is valid UTF-8 (NULL for a NULL payload)."""
    return F.is_valid_utf8(value.cast("string"))


@dataclass(frozen=True)
class LineFields:
    """The pieces of one parsed line, as Column expressions."""

    name: Column
    ints: tuple[Column, ...]
    valid: Column
    reason: Column


def split_line(text: Column, n_ints: int = 2, is_text_valid: Column | None = None) -> LineFields:
    """Describe ``text`` as a name followed by ``n_ints`` integer fields.

    ``is_text_valid`` is the UTF-8 validity of the source payload when it was
    binary; pass None for text that is valid by construction.  ``valid`` is
    never NULL: a NULL line is invalid.  ``reason`` is NULL for a valid line
    and otherwise the first of :data:`REJECT_REASONS` that applies; the field
    count for ``too_few_fields`` ignores trailing empty fields.
    """
    fields = F.split(text, ",", -1)
    raw = [F.get(fields, i + 1) for i in range(n_ints)]
    shaped = [f.rlike(INT_TEXT) for f in raw]
    typed = [f.try_cast("int") for f in raw]
    n_needed = n_ints + 1

    valid = text.rlike(line_shape(n_ints))
    if is_text_valid is not None:
        valid = is_text_valid & valid
    for t in typed:
        valid = valid & t.isNotNull()
    valid = F.coalesce(valid, F.lit(False))

    kept_fields = F.size(F.split(F.regexp_replace(text, r",+\z", ""), ",", -1))
    all_shaped = shaped[0]
    for s in shaped[1:]:
        all_shaped = all_shaped & s
    all_typed = typed[0].isNotNull()
    for t in typed[1:]:
        all_typed = all_typed & t.isNotNull()

    reason = F.when(text.isNull(), F.lit("null_value"))
    if is_text_valid is not None:
        reason = reason.when(~is_text_valid, F.lit("bad_utf8"))
    reason = (
        reason.when((text == "") | (kept_fields < n_needed), F.lit("too_few_fields"))
        .when(~F.coalesce(all_shaped, F.lit(False)), F.lit("not_integer"))
        .when(~all_typed, F.lit("out_of_range"))
    )
    return LineFields(name=F.get(fields, 0), ints=tuple(typed), valid=valid, reason=reason)


def strict(column: Column, valid: Column, message: Column) -> Column:
    """``column`` where ``valid``, otherwise raise ``message``.

    Used by fail-fast parsing.  Each output column carries the check, so the
    optimizer cannot prune the validation away with an unused column.
    """
    return F.when(valid, column).otherwise(F.raise_error(message))
