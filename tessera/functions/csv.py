"""Column builders that parse one comma-separated line into typed fields.

A field enclosed in double quotes may hold commas, and a doubled quote inside
it stands for one quote. Parsing is a regular-expression split evaluated by
the JVM, so landing lines never pass through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import ColumnOrName, col

# A field and the comma behind it: enclosed in double quotes, or else up to the next
# comma. A quote inside a field encloses nothing.
_FIELD = r'("(?:[^"]++|"")*+"|[^,]*),'


def strip_final_cr(line: ColumnOrName) -> Column:
    """Drop one final carriage return left by CRLF files."""
    return F.regexp_replace(col(line), r"\r\z", "")


def split_fields(line: ColumnOrName) -> Column:
    """The line's raw fields as an array, quotes still in place.

    Lines without a double quote split on every comma; only lines holding a
    quote need the quote-aware pattern.
    """
    line = col(line)
    quoted = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), F.lit(1))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def text_value(field: Column) -> Column:
    """Field value: quotes removed, doubled quotes undone; only a bare empty field is NULL."""
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    quoted = field.rlike(r'^".*"$')
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(F.nullif(field, F.lit("")))


def unquote(field: Column) -> Column:
    """As ``text_value``, but a quoted empty field is NULL as well."""
    return F.nullif(text_value(field), F.lit(""))


def field(fields: Column, index: int) -> Column:
    """The unquoted value of 0-based field ``index``."""
    return unquote(F.get(fields, index))


def parse_fields(line: ColumnOrName) -> Column:
    """All unquoted field values of a line (one split, then a per-element map)."""
    return F.transform(split_fields(strip_final_cr(line)), unquote)


def integer_text_ok(value: Column, bits: int = 32) -> Column:
    """True for NULL (an empty field) or integer text within ``bits``-bit range."""
    target = "int" if bits == 32 else "bigint"
    return value.isNull() | (is_integer_text(value) & value.try_cast(target).isNotNull())


def is_integer_text(value: Column) -> Column:
    """True for an optional minus sign followed by digits."""
    return value.rlike(r"^-?[0-9]+\z")


def iso_date_or_reject(value: Column) -> tuple[Column, Column]:
    """Parse ``YYYY-MM-DD`` text: (date, ok flag). Empty (NULL) is accepted as NULL."""
    typed = F.when(
        value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(value, "yyyy-MM-dd")
    )
    ok = value.isNull() | typed.isNotNull()
    return typed, ok
