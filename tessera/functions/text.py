"""Column builders for cleansing text and coded values.

All builders return ``Column`` expressions made of Spark built-ins, so they
run inside whole-stage code generation with no Python in the row path.
Trimming removes U+0020 spaces only; tabs and no-break spaces are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces; other white space stays."""
    return F.trim(col(c))


def is_untrimmed(c: ColumnOrName) -> Column:
    """True when a non-NULL value differs from its space-trimmed form."""
    c = col(c)
    return c.isNotNull() & (c != F.trim(c))


def normalized_code(c: ColumnOrName) -> Column:
    """A code compared case- and padding-insensitively: trimmed, upper-cased."""
    return F.upper(F.trim(col(c)))


def decode_codes(c: ColumnOrName, mapping: Mapping[str, str], default: str = "N/A") -> Column:
    """Map a trimmed, upper-cased code to its label; anything else is ``default``.

    ``mapping`` keys are the normalized codes. NULL and unknown codes give the
    default because a NULL condition falls through to ``otherwise``.
    """
    return decode_synonyms(c, {label: [code] for code, label in mapping.items()}, default)


def decode_synonyms(
    c: ColumnOrName, groups: Mapping[str, Iterable[str]], default: str = "N/A"
) -> Column:
    """As ``decode_codes`` with several accepted spellings per label."""
    norm = normalized_code(c)
    expr = None
    for label, spellings in groups.items():
        cond = norm.isin(list(spellings))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def recode_passthrough(c: ColumnOrName, mapping: Mapping[str, str | None]) -> Column:
    """Exact-match recode that keeps unknown values unchanged.

    Keys match case- and space-sensitively; a key may map to ``None`` to turn
    that value into NULL.
    """
    c = col(c)
    expr = None
    for code, label in mapping.items():
        value = F.lit(label).cast("string")
        expr = F.when(c == code, value) if expr is None else expr.when(c == code, value)
    return expr.otherwise(c) if expr is not None else c


def standardize_country(
    c: ColumnOrName,
    aliases: Mapping[str, Iterable[str]],
    missing: Iterable[str | None] = ("",),
    default: str = "N/A",
) -> Column:
    """Standardise a typed country value.

    Aliases match the raw value exactly, before any trimming, and
    case-sensitively. Values in ``missing`` and NULL give ``default``; every
    other value is returned space-trimmed.
    """
    c = col(c)
    expr = None
    for name, spellings in aliases.items():
        cond = c.isin(list(spellings))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    blank = c.isNull() | c.isin([m for m in missing if m is not None])
    expr = F.when(blank, F.lit(default)) if expr is None else expr.when(blank, F.lit(default))
    return expr.otherwise(F.trim(c))


def key_prefix(c: ColumnOrName, length: int, separator: str = "-", replacement: str = "_") -> Column:
    """The first ``length`` characters with ``separator`` replaced (a category id)."""
    return F.replace(F.substring(col(c), 1, length), F.lit(separator), F.lit(replacement))


def key_suffix(c: ColumnOrName, start: int) -> Column:
    """Characters from 1-based position ``start`` on; empty when shorter."""
    c = col(c)
    return F.substring(c, start, 2147483647)


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove one leading, case-sensitive ``prefix``."""
    c = col(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 2147483647)).otherwise(c)


def strip_separators(c: ColumnOrName, separator: str = "-") -> Column:
    """Remove every occurrence of ``separator``."""
    return F.replace(col(c), F.lit(separator), F.lit(""))


def resolve_precedence(primary: ColumnOrName, fallback: ColumnOrName, unknown: str, default: str = "N/A") -> Column:
    """An attribute held by two systems: ``primary`` unless it equals ``unknown``,
    then ``fallback``, then ``default``. A NULL primary also falls through."""
    primary = col(primary)
    return F.when(primary != unknown, primary).otherwise(F.coalesce(col(fallback), F.lit(default)))


def char_length(c: ColumnOrName) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col(c))
