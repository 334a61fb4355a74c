"""JSON field extraction for log lines and topic payloads.

A line counts only if it is one complete JSON object: text after it, a second object or
single-quoted names make it malformed. Fields are read as text: a JSON string arrives exactly as
written and a JSON number as its digits, so 18-digit ids stay exact and quoted and unquoted numbers
are treated alike. Fields that must be JSON strings can be asked for as such.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text of a base-10 integer: digits after an optional minus sign.
INTEGER_TEXT = r"^-?[0-9]+\z"


def parse_fields(text: Column, fields: list[str], strings: tuple[str, ...] = ()) -> Column:
    """Struct of the named top-level fields as text, or NULL if ``text`` is not one JSON object.

    Fields also named in ``strings`` are read with their JSON type and are NULL unless they are JSON strings.

    The parser stops after the first complete value. The text is therefore parsed as the first of
    two array elements, the second being null, which fails if anything follows the object.
    """
    columns = ", ".join(f"{name}: {'variant' if name in strings else 'string'}" for name in fields)
    values = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), f"array<struct<{columns}>>", {"allowSingleQuotes": "false"})
    # A lambda gives a value a name, so that it is computed once.
    parsed = F.transform(F.array(values), lambda v: F.when((F.size(v) == 2) & F.get(v, 1).isNull(), F.get(v, 0)))
    if strings:
        parsed = F.transform(parsed, lambda v: F.when(v.isNotNull(), F.struct(*[_text(v, name, name in strings) for name in fields])))
    return F.get(parsed, 0)


def _text(parsed: Column, name: str, is_string: bool) -> Column:
    field = parsed.getField(name)
    return (string_value(field) if is_string else field).alias(name)


def string_value(field: Column) -> Column:
    """The text of a field read with its JSON type, or NULL if it is not a JSON string."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def with_parsed(df: DataFrame, expr: Column, name: str, *keep: str) -> DataFrame:
    """``keep`` columns of ``df`` plus ``expr`` as column ``name``, evaluated once per row.

    Readers filter on fields of the parsed value. Pushed below a plain
    projection, such a filter would repeat the parse once per reference; the
    value is produced by a generator (an explode of a one-element array), which
    filters do not cross, so each row is parsed exactly once.
    """
    return df.select(*keep, F.explode(F.array(expr)).alias(name))


def is_object(parsed: Column) -> Column:
    """True when the parsed text was one complete JSON object."""
    return parsed.isNotNull()


def integer_value(text: Column) -> Column:
    """The text as a bigint when it is a base-10 integer in range, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def non_empty(text: Column) -> Column:
    return text.isNotNull() & (text != F.lit(""))
