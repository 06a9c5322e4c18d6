"""String expressions: slices, delimited pieces, templates and number text."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def char_at(c: Column, index: int) -> Column:
    """The character at a 0-based index from the start (negative: from the end)."""
    pos = index + 1 if index >= 0 else index
    return F.substring(c, pos, 1)


def last_chars(c: Column, n: int) -> Column:
    """The last ``n`` characters, or the whole value when shorter (``s[-n:]``)."""
    return F.substring(c, -n, n)


def drop_last(c: Column, n: int = 1) -> Column:
    """All but the last ``n`` characters (``s[:-n]``); empty when shorter."""
    return F.substring(c, F.lit(1), F.greatest(F.length(c) - n, F.lit(0)))


def split_part(c: Column, delimiter: str, index: int) -> Column:
    """The ``index``-th (0-based) piece after splitting on a literal delimiter; null when absent."""
    return F.get(F.split(c, re.escape(delimiter), -1), index)


def split_pieces(c: Column, delimiter: str) -> Column:
    """All pieces after splitting on a literal delimiter, keeping empty pieces."""
    return F.split(c, re.escape(delimiter), -1)


def plain_decimal(c: Column) -> Column:
    """Number text with the shortest exact digits and no exponent, at least one decimal.

    ``1635.3`` gives ``'1635.3'``, ``5.0`` gives ``'5.0'``, ``1.2e7`` gives
    ``'12000000.0'`` and ``1e-12`` gives ``'0.000000000001'``.
    """
    text = c.cast("double").cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    power = part(4).try_cast("int")
    digits = F.concat(part(2), F.regexp_replace(part(3), "0+$", ""))
    long = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    after = F.substr(long, power + 2)
    large = F.concat(F.left(long, power + 1), F.lit("."), F.when(after == "", "0").otherwise(after))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power.isNull(), text).otherwise(F.concat(part(1), F.when(power > 0, large).otherwise(small)))


_PLACEHOLDER = re.compile(r"\{\{\s*([A-Za-z_][A-Za-z0-9_.]*)\s*\}\}")


def render_template(template: str, values: Mapping[str, Column]) -> Column:
    """Fill ``{{ name }}`` and dotted ``{{ record.field }}`` placeholders from columns.

    ``values`` maps each top-level name to a column; a dotted name reads a
    field of a struct column.  A null value renders as an empty string.  The
    template is split once on the driver; rows are filled by ``concat``.
    """
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        head, *rest = m.group(1).split(".")
        expr = values[head]
        for field in rest:
            expr = expr.getField(field)
        parts.append(F.coalesce(expr.cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def full_upper(c: Column) -> Column:
    """Full Unicode upper case (``'ß'`` becomes ``'SS'``)."""
    return F.upper(c)
