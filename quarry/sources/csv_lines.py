"""Supplier CSV judged line by line: a line is either loaded with the declared types or set aside as it came.

Spark's own CSV reader is lenient: it fills up short lines, cuts long ones and
takes stray quotes as text.  Here a line has to fit the format first, and only
then is it read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A field in quotes, where two quotes mean one, or a field without any quote.
#: Possessive repeats never go back, so long fields need no deep stack.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

#: How the text of each type has to look; the value must also exist, as 2023-02-30 doesn't.
_FORMATS = {"float": r"\A-?[0-9]+(\.[0-9]+)?\z", "double": r"\A-?[0-9]+(\.[0-9]+)?\z", "int": r"\A-?[0-9]+\z", "date": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"}


def judge_csv_lines(lines: DataFrame, schema: str, value: str = "value", rejected: str = "rejected_line") -> DataFrame:
    """``lines`` with the fields of ``schema`` in place of ``value``, and with ``rejected``.

    A good line has its fields and a null ``rejected``; of a bad one only
    ``rejected`` is known, the line as delivered.  Empty fields are null, quoted
    or not.  ``schema`` may have strings, floats, doubles, ints and dates.
    """
    fields = T.StructType.fromDDL(schema).fields
    line = rf"\A{_FIELD}(?:,{_FIELD}){{{len(fields) - 1}}}\z"
    texts = F.from_csv(F.col(value), ", ".join(f"`{f.name}` string" for f in fields), {"escape": '"', "mode": "PERMISSIVE"})
    kept = [c for c in lines.columns if c != value]
    judged = lines.select(*kept, F.col(value).alias("__line"), F.when(F.col(value).rlike(line), texts).alias("__texts"))
    good, values = F.col("__texts").isNotNull(), []
    for f in fields:
        text, kind = F.nullif(F.col("__texts")[f.name], F.lit("")), f.dataType.simpleString()
        typed = text if kind == "string" else F.when(text.rlike(_FORMATS[kind]), text.try_cast(f.dataType))
        good &= text.isNull() | typed.isNotNull()
        values.append(typed.alias(f.name))
    judged = judged.select(*kept, "__line", good.alias("__good"), *values)
    return judged.select(
        *kept, *(F.when(F.col("__good"), F.col(f.name)).alias(f.name) for f in fields), F.when(~F.col("__good"), F.col("__line")).alias(rejected)
    )
