"""Column expressions used by the marts and reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestat.spec import QUARTER_MONTHS, SERVICE_COUNT_KEY, UNKNOWN_QUARTER_NAME

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# Text form of a strictly valid 32-bit count: optional sign, decimal digits,
# surrounding whitespace allowed.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_of(service_number: Column | str = "service_number") -> Column:
    """First character of the service code as stored: no trimming, no case folding.

    NULL stays NULL and an empty code gives an empty category.
    """
    return F.substring(_col(service_number), 1, 1)


def quarter_of(report_month: Column | str = "report_month") -> Column:
    """Quarter of a report month by numeric equality; everything else is Q4.

    NULL, 0, 13 and 3.5 all land in Q4, while 3.000 is Q1. The month is never
    truncated or rounded first.
    """
    m = _col(report_month)
    expr = None
    for quarter, months in QUARTER_MONTHS.items():
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(quarter)) if expr is None else expr.when(cond, F.lit(quarter))
    return expr.otherwise(F.lit("Q4"))


def whole_month(report_month: Column | str = "report_month") -> Column:
    """The report month as an int when it is a whole number 1 to 12, else NULL."""
    m = _col(report_month)
    valid = (m >= 1) & (m <= 12) & (m == F.floor(m))
    return F.when(valid, m.cast("int"))


def json_text(doc: Column | str, key: str) -> Column:
    """Top-level ``key`` of a JSON object as text, like PostgreSQL's ``->>``.

    Strings come without quotes, other values as their JSON text. The last
    duplicate key wins and ``\\u`` escaped key spellings match. A missing key,
    JSON null, a non-object document or a NULL document gives NULL.
    """
    schema = T.StructType([T.StructField(key, T.StringType())])
    return F.from_json(_col(doc), schema).getField(key)


def json_value(doc: Column | str, key: str) -> Column:
    """Top-level ``key`` of a JSON object as a VARIANT, keeping the JSON type.

    Unlike :func:`json_text` this tells a JSON null (a variant null) from a
    missing key (SQL NULL) and a number from a quoted number.
    """
    schema = T.StructType([T.StructField(key, T.VariantType())])
    return F.from_json(_col(doc), schema).getField(key)


def int_text_value(text: Column) -> Column:
    """``text`` as a 32-bit integer when it is a valid integer text, else NULL.

    Valid: optional sign and decimal digits, surrounding whitespace ignored,
    within the 32-bit range. ``2.5``, ``''``, ``1e3`` and ``3000000000`` are
    not valid.
    """
    digits = F.regexp_extract(text, _INTEGER_TEXT, 1)
    wide = F.when(digits != "", digits).try_cast("long")
    return F.when(wide.between(INT_MIN, INT_MAX), wide.cast("int"))


def service_count(
    details: Column | str = "details", key: str = SERVICE_COUNT_KEY, strict: bool = True
) -> Column:
    """Service count of a row: ``key`` of ``details`` converted to a 32-bit integer.

    NULL when the document, the key or its value is absent. Any other value
    that is not an integer text raises in strict mode (the job fails, as a
    database cast would) and gives NULL otherwise. Apply it after the
    eligibility filter so that ineligible rows can never raise.
    """
    raw = json_text(details, key)
    value = int_text_value(raw)
    if not strict:
        return value
    return (
        F.when(raw.isNull(), F.lit(None).cast("int"))
        .when(value.isNotNull(), value)
        .otherwise(
            F.raise_error(F.concat(F.lit(f"invalid integer in '{key}': "), raw)).cast("int")
        )
    )


def label_of(code: Column | str, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Looks a code up in a literal mapping; unknown or NULL codes give ``default``."""
    pairs: list[Column] = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), _col(code))
    return found if default is None else F.coalesce(found, F.lit(default))


def quarter_name(quarter: Column | str, names: Mapping[str, str]) -> Column:
    """Display name of a quarter, with a fallback text for any other value."""
    return label_of(quarter, names, UNKNOWN_QUARTER_NAME)


def caption(prefix: str, quarter: Column | str, names: Mapping[str, str]) -> Column:
    """Fixed text followed by the quarter's display name (or the wrong-quarter text)."""
    return F.concat(F.lit(prefix), quarter_name(quarter, names))


def grouped_text(n: Column | str, width: int = 10) -> Column:
    """Integer with a space between groups of three digits, left-padded to ``width``.

    The width is a minimum: longer numbers are never cut.
    """
    return F.translate(F.format_string(f"%,{width}d", _col(n)), ",", " ")


def signed_grouped_text(n: Column | str) -> Column:
    """Always-signed integer with spaced thousands (``+5 521``, ``-5 521``, ``+0``)."""
    c = _col(n)
    return F.when(c.isNotNull(), F.translate(F.format_string("%+,d", c), ",", " "))


def wrap_label(text: Column | str, sep: str = "<br>") -> Column:
    """Replaces only the first space of a label with ``sep``."""
    return F.regexp_replace(_col(text), "^([^ ]*) ", "$1" + sep)


def pct_change_tenths(base: Column | str, current: Column | str) -> Column:
    """Percentage change rounded to one decimal with ties to even.

    ``p = (current - base) / base * 100`` in double precision, then
    ``rint(p * 10) / 10``; NULL on a zero or NULL base.
    """
    b, c = _col(base), _col(current)
    p = F.try_divide((c - b).cast("double"), b.cast("double")) * F.lit(100.0)
    return F.rint(p * F.lit(10.0)) / F.lit(10.0)


def delta_text(base: Column | str, current: Column | str) -> Column:
    """Change as text, with ``+`` only when it is positive (``+1``, ``0``, ``-1``)."""
    d = _col(current) - _col(base)
    return F.when(d > 0, F.concat(F.lit("+"), d.cast("string"))).otherwise(d.cast("string"))


def pct_text(base: Column | str, current: Column | str) -> Column:
    """Percentage change as text: ``+`` only on growth, ``N/A`` on a zero base."""
    b, c = _col(base), _col(current)
    d = c - b
    number = F.concat(F.format_string("%.1f", pct_change_tenths(b, c)), F.lit("%"))
    return F.when(b == 0, F.lit("N/A")).when(d > 0, F.concat(F.lit("+"), number)).otherwise(number)


def signed_pct_text(base: Column | str, current: Column | str) -> Column:
    """Always-signed percentage change; ``+inf%``, ``-inf%`` or ``+nan%`` on a zero base.

    NULL when either value is NULL.
    """
    b, c = _col(base), _col(current)
    d = c - b
    return (
        F.when(b.isNull() | c.isNull(), F.lit(None).cast("string"))
        .when((b == 0) & (d > 0), F.lit("+inf%"))
        .when((b == 0) & (d < 0), F.lit("-inf%"))
        .when(b == 0, F.lit("+nan%"))
        .otherwise(F.concat(F.format_string("%+.1f", pct_change_tenths(b, c)), F.lit("%")))
    )


def row_digest(columns: Sequence[str]) -> Column:
    """128 bits that name the values of ``columns``: equal rows have equal digests, NULLs included.

    The digest is of the row as JSON, which tells NULL from an empty text or list.
    """
    return F.unhex(F.md5(F.to_json(F.struct(*columns)).cast("binary")))


def normalized_id(c: Column | str) -> Column:
    """Identifier with surrounding whitespace removed and letters lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
