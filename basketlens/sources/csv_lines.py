"""Parse raw CSV lines of a spreadsheet export into typed actions.

Each input row is one physical line (``file_name``, ``line_number``,
``line``).  A line is cleaned (one trailing carriage return and a leading
byte-order mark dropped), blank and header lines are skipped, and every
other line is either a good action or goes to quarantine unchanged.  All
checks are built-in column expressions, so parsing runs inside whole-stage
code generation on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.schema import ACTION_COLUMNS, LOG_FIELDS

HEADER = ",".join(ACTION_COLUMNS)
BOM = "﻿"

# One CSV field: a quoted run with doubled quotes inside, or plain text
# without quotes or commas.  Patterns end in \z: Java's $ would also match
# before a final carriage return.  Repeats are possessive (*+), so that a line
# of any length needs no stack.
_QUOTED = r'"(?:[^"]|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"^-?[0-9]+\z"
_NUMBER = r"^-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Columns that may be empty (and are then null).
OPTIONAL = ("age_range", "city_level", "shop_register_date")
# Float-coded integer columns.
FLOAT_CODED = ("age_range", "city_level")

_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
_RAW_SCHEMA = ", ".join(f"`{c}` string" for c in ACTION_COLUMNS)


def clean_line(line: Column) -> Column:
    """Drop one trailing ``\\r`` and a leading byte-order mark."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.regexp_replace(no_cr, "^" + BOM, "")


def _field_count(text: Column) -> Column:
    bare = F.regexp_replace(text, _QUOTED, "")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1


def _typed(name: str, dtype, raw: Column) -> Column:
    """Typed value of one raw field; null when empty or unparseable."""
    kind = dtype.simpleString()
    if kind in ("bigint", "int"):
        if name in FLOAT_CODED:
            num = F.when(raw.rlike(_NUMBER), raw.try_cast("double"))
            integral = (num == F.floor(num)) & (F.abs(num) < F.lit(2.0**31))
            return F.when(integral, num.cast("int"))
        return F.when(raw.rlike(_INTEGER), raw.try_cast(kind))
    if kind == "double":
        return F.when(raw.rlike(_NUMBER), raw.try_cast("double"))
    if kind == "timestamp_ntz":
        return F.when(raw.rlike(_TIME), raw.try_cast("timestamp_ntz"))
    return F.when(raw != F.lit(""), raw)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag every line as ``skip``, ``good`` or ``bad`` and parse the good ones.

    Returns ``file_name``, ``line_number``, ``line`` (as delivered),
    ``status`` and the twenty typed action columns.  The steps are separate
    projections: the line is split once, each field is typed once, and the
    verdict only reads those columns.  Lines of the wrong shape are never
    split, since the splitter fails on very many fields.
    """
    text = clean_line(F.col("line"))
    staged = lines.select("file_name", "line_number", "line", text.alias("text"))
    shaped = F.col("text").rlike(_LINE) & (_field_count(F.col("text")) == len(ACTION_COLUMNS))
    # The split runs as a generator, so it happens once per line and later
    # filters on the verdict are not pushed below it (which would repeat
    # the split for every field).
    raw_fields = staged.select(
        "file_name", "line_number", "line", "text",
        shaped.alias("shaped"),
        F.inline(F.array(F.from_csv(F.when(shaped, F.col("text")), _RAW_SCHEMA, _CSV_OPTIONS))),
    ).select(
        "file_name", "line_number", "line", "text", "shaped",
        *[F.col(c).alias(f"raw_{c}") for c in ACTION_COLUMNS],
    )
    typed = raw_fields.select(
        "file_name", "line_number", "line", "text", "shaped",
        *[F.col(f"raw_{n}") for n, _ in LOG_FIELDS],
        *[_typed(n, t, F.col(f"raw_{n}")).alias(n) for n, t in LOG_FIELDS],
    )
    valid = F.col("shaped")
    for name, _ in LOG_FIELDS:
        raw = F.col(f"raw_{name}")
        present = F.col(name).isNotNull()
        if name in OPTIONAL:
            ok = raw.isNull() | (raw == F.lit("")) | present
        else:
            ok = present
        valid = valid & F.coalesce(ok, F.lit(False))
    skip = (F.col("text") == F.lit("")) | (F.col("text") == F.lit(HEADER))
    status = F.when(skip, F.lit("skip")).when(valid, F.lit("good")).otherwise(F.lit("bad"))
    return typed.select("file_name", "line_number", "line", status.alias("status"), *ACTION_COLUMNS)


def good_actions(lines: DataFrame, classified: bool = False) -> DataFrame:
    """Typed actions of the good lines, keyed by file and line number.

    ``classified`` says that ``lines`` is already the output of
    ``classify_lines``.
    """
    verdicts = lines if classified else classify_lines(lines)
    return (
        verdicts.filter(F.col("status") == F.lit("good"))
        .select("file_name", "line_number", *ACTION_COLUMNS)
    )


def bad_lines(lines: DataFrame, classified: bool = False) -> DataFrame:
    """Data lines that cannot be parsed, with their text unchanged."""
    verdicts = lines if classified else classify_lines(lines)
    return (
        verdicts.filter(F.col("status") == F.lit("bad"))
        .select("file_name", "line_number", "line")
    )


def first_lines(actions: DataFrame) -> DataFrame:
    """Of the good lines for one action, the first by file name and number."""
    rest = [c for c in ACTION_COLUMNS if c != "action_id"]
    first = F.min(F.struct("file_name", "line_number", F.struct(*rest).alias("row"))).alias("first")
    return actions.groupBy("action_id").agg(first).select("action_id", "first.row.*").select(*ACTION_COLUMNS)
