"""Parsing of raw pipe-delimited export files delivered as text lines.

Each export file arrives as rows ``(file_name, line_no, line, received_at)``: line 1 is a
header naming the columns, then data lines, a blank line and a ``(N rows affected)`` footer.
Files carry dirt: a byte-order mark, Windows line ends, ``NULL`` or empty fields, wrong field
counts, decimal commas, non-ISO dates, padded values and repeated lines.

Everything is column expressions over the lines: no Python per line.  Fields are mapped to
columns through each file's own header.  When every file shares one header layout (the usual
case) the mapping is a literal; otherwise each line is joined to its file's column positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.spec import EXPORT_COLUMNS

WHOLE_RE = r"^[+-]?[0-9]+$"
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
FOOTER_RE = r"^\s*\(\s*[0-9]+\s+rows?\s+affected\s*\)\s*$"

EXPECTED = [c for c, _ in EXPORT_COLUMNS]
TYPES = dict(EXPORT_COLUMNS)


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), r"\r\z", "")


def classify(lines: DataFrame) -> DataFrame:
    """Adds ``text`` (cleaned line) and ``kind``: header, blank, footer or data."""
    text = clean_line(F.col("line"))
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(text.rlike(r"^\s*$"), F.lit("blank"))
        .when(text.rlike(FOOTER_RE), F.lit("footer"))
        .otherwise(F.lit("data"))
    )
    return lines.select("*", text.alias("text"), kind.alias("kind"))


def _positions(header: Column) -> Column:
    """1-based position of every expected column in a header line; a missing one fails the load."""
    names = F.transform(F.split(header, r"\|", -1), F.trim)

    def position(name):
        found = F.array_position(names, name)
        message = F.concat(F.lit("export header lacks column "), F.lit(name))
        return F.when(found > 0, found.cast("int")).otherwise(F.raise_error(message).cast("int"))

    return F.array(*[position(c) for c in EXPECTED])


def with_fields(classified: DataFrame) -> DataFrame:
    """Adds ``fields`` (the split line) and ``positions`` (where its file has each expected column).

    Lines of a file without a header are read in the expected order.
    """
    headers = classified.where(F.col("kind") == "header")
    expected = F.array(*[F.lit(i + 1) for i in range(len(EXPECTED))])
    split = classified.select("*", F.split(F.col("text"), r"\|", -1).alias("fields"))
    layouts = headers.select("text").distinct().take(2)
    if len(layouts) < 2:
        names = [n.strip() for n in layouts[0]["text"].split("|")] if layouts else EXPECTED
        missing = [c for c in EXPECTED if c not in names]
        if missing:
            raise ValueError(f"export header lacks columns {missing[:5]}")
        return split.select("*", F.array(*[F.lit(names.index(c) + 1) for c in EXPECTED]).alias("positions"))
    per_file = headers.groupBy("file_name").agg(F.min(_positions(F.col("text"))).alias("_own"))
    return split.join(per_file, "file_name", "left").select(
        *split.columns, F.coalesce("_own", expected).alias("positions"))


def field_of(name: str) -> Column:
    """The raw text of column ``name`` for a line (null when the line is too short)."""
    return F.try_element_at(F.col("fields"), F.col("positions")[EXPECTED.index(name)])


def _value(raw: Column) -> Column:
    """Trimmed field; empty and the literal NULL become null."""
    t = F.trim(raw)
    return F.when((t == "") | (t == "NULL"), F.lit(None).cast("string")).otherwise(t)


def _check(name: str, v: Column) -> Column:
    """True when the trimmed value is acceptable for the column's type (null is acceptable)."""
    kind = TYPES[name]
    if name == "client_id":
        return v.isNotNull() & v.rlike(WHOLE_RE) & v.try_cast("bigint").isNotNull()
    if name == "Month":
        return v.isNotNull() & v.rlike(ISO_DATE_RE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    if name == "Target":
        return v.isin("0", "1")
    if kind in ("bigint", "double"):
        return v.isNull() | (v.rlike(NUMBER_RE) & _fits(kind, v))
    return F.lit(True)


def _fits(kind: str, v: Column) -> Column:
    """True when a number is within the range of its type."""
    if kind == "bigint":
        return F.when(v.rlike(WHOLE_RE), v.try_cast("bigint").isNotNull()).otherwise(
            F.abs(v.try_cast("double")) < F.lit(2.0**63))
    return F.abs(v.try_cast("double")) < F.lit(float("inf"))


def _typed(name: str, v: Column) -> Column:
    kind = TYPES[name]
    if kind == "date":
        return F.try_to_date(v, "yyyy-MM-dd").alias(name)
    if kind == "bigint":
        return F.when(v.rlike(WHOLE_RE), v.try_cast("bigint")).otherwise(
            v.try_cast("double").try_cast("bigint")).alias(name)
    if kind == "double":
        return v.try_cast("double").alias(name)
    return v.alias(name)


def parse(lines: DataFrame) -> DataFrame:
    """Data lines with their trimmed values, a validity flag and a reject reason.

    Columns: ``file_name, line_no, line, received_at``, the trimmed values as ``v_{col}`` and
    ``reason`` (null for a valid line, else 'field_count' or 'bad_value').
    """
    fielded = with_fields(classify(lines))
    data = fielded.where(F.col("kind") == "data")
    values = {c: _value(field_of(c)) for c in EXPECTED}
    ok = F.lit(True)
    for c in EXPECTED:
        ok = ok & F.coalesce(_check(c, values[c]), F.lit(False))
    n = F.size("fields")
    reason = (
        F.when(n != F.lit(len(EXPECTED)), F.lit("field_count"))
        .when(~ok, F.lit("bad_value"))
    )
    return data.select(
        "file_name", "line_no", "line", "received_at",
        *[values[c].alias(f"v_{c}") for c in EXPECTED],
        reason.alias("reason"),
    )


def typed_records(parsed: DataFrame) -> DataFrame:
    """Valid lines as panel-typed records plus ``file_name, line_no, received_at``."""
    return parsed.where(F.col("reason").isNull()).select(
        *[_typed(c, F.col(f"v_{c}")) for c in EXPECTED], "file_name", "line_no", "received_at"
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """The quarantine: rejected data lines as stored, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def footer_mismatches(lines: DataFrame) -> DataFrame:
    """Files whose footer count differs from their number of data lines (valid or not)."""
    c = classify(lines)
    per_file = c.groupBy("file_name").agg(
        F.count_if(F.col("kind") == "data").alias("data_lines"),
        F.max(F.when(F.col("kind") == "footer",
                     F.regexp_extract("text", r"([0-9]+)", 1).cast("long"))).alias("footer_rows"),
    )
    return per_file.where(F.col("footer_rows").isNotNull() & (F.col("footer_rows") != F.col("data_lines")))


def check_footers(lines: DataFrame) -> None:
    """Fails the load when any file's footer disagrees with its data lines."""
    bad = footer_mismatches(lines).limit(5).collect()
    if bad:
        detail = ", ".join(f"{r.file_name}: footer {r.footer_rows} vs {r.data_lines} lines" for r in bad)
        raise ValueError(f"export footer counts do not match: {detail}")


def raw_rows(lines: DataFrame) -> DataFrame:
    """Every non-header, non-blank line (footers included) split into text columns as written."""
    fielded = with_fields(classify(lines))
    rows = fielded.where(F.col("kind").isin("data", "footer"))
    return rows.select(*[field_of(c).alias(c) for c in EXPECTED], "file_name", "line_no")
