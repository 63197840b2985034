"""Typed rows from the text of a MySQL dump, one row per line.

A dump holds multi-row ``INSERT`` statements: a header line
``insert into `table`(`col`,...) values`` followed by one tuple per line, the
last ending in ``;``. The job works on a table of ``(line_no, line)`` and
never brings text to the driver:

1. Header lines are found by a pattern and give the table and column list.
2. Every tuple line is tied to the closest header above it. This is an
   as-of lookup on ``line_no``: lines are cut into fixed-size buckets, a
   window inside each bucket carries the last header forward, and a small
   running maximum over buckets supplies the header in force when a bucket
   starts. No group ever holds more than one bucket of lines.
3. Each tuple is checked against the full literal grammar, split into
   literals, unescaped with array functions, and cast to the contract's
   types with ANSI casts, so a malformed value fails the job.

A layout the job does not know (a header whose tuples are not the lines
right after it, a tuple outside any statement, a value count that differs
from the column list, another statement that loads rows) fails the job with a
message.

``write_dump`` renders tables as such text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmart.contracts import schema_of


class DumpFormatError(ValueError):
    """The dump's text does not have the layout or grammar the reader accepts."""


# Statement header: insert into `table`(`col`, ...) values
HEADER = r"(?i)^\s*insert\s+into\s+`?(\w+)`?\s*\(([^)]*)\)\s*values\s*$"
# Start of any statement that carries rows; one that is no HEADER has an unknown layout.
STATEMENT = r"(?i)^\s*(insert|replace|load\s+(data|xml))\b"
# One literal: a quoted string with backslash escapes, bare NULL, or a number.
LITERAL = r"'(?:[^'\\]++|\\[\s\S])*+'|NULL|-?[0-9]+(?:\.[0-9]+)?"
# A whole tuple line: (v, v, ...) followed by ',' or by ';' on the last line.
TUPLE = rf"^\s*\(\s*(?:{LITERAL})(?:\s*,\s*(?:{LITERAL}))*\s*\)\s*[,;]\s*$"
# Escapes that stand for a control character: \0 NUL, \n LF, \r CR. Any other
# escaped character, such as \' \" or \\, stands for itself.
ESCAPES = {"0": "\u0000", "n": "\n", "r": "\r"}

BUCKET_LINES = 1 << 20


def _unescape(literal: F.Column) -> F.Column:
    """A quoted literal's text with its escapes resolved, or NULL for bare NULL."""
    inner = F.regexp_extract(literal, r"^'([\s\S]*)'$", 1)
    pieces = F.regexp_extract_all(inner, F.lit(r"\\[\s\S]|[^\\]+"), 0)

    def resolve(p: F.Column) -> F.Column:
        out = F.substring(p, 2, 1)
        for code, char in ESCAPES.items():
            out = F.when(F.substring(p, 2, 1) == code, F.lit(char)).otherwise(out)
        return F.when(F.startswith(p, F.lit("\\")), out).otherwise(p)

    text = F.array_join(F.transform(pieces, resolve), "")
    return F.when(literal == "NULL", F.lit(None).cast("string")).when(literal.startswith("'"), text).otherwise(literal)


def _statement_of_each_line(lines: DataFrame) -> DataFrame:
    """Every line with the line number of the closest header at or above it (NULL before the first)."""
    marked = lines.select(
        "line_no",
        "line",
        F.when(F.col("line").rlike(HEADER), F.col("line_no")).alias("header_no"),
        F.floor(F.col("line_no") / BUCKET_LINES).alias("bucket"),
    )
    in_bucket = Window.partitionBy("bucket").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    carried = marked.withColumn("local_header", F.last("header_no", ignorenulls=True).over(in_bucket))
    last_per_bucket = marked.groupBy("bucket").agg(F.max("header_no").alias("bucket_header"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = last_per_bucket.select("bucket", F.max("bucket_header").over(before).alias("start_header"))
    return carried.join(starts, "bucket", "left").select(
        "line_no", "line", "header_no", F.coalesce("local_header", "start_header").alias("statement_no")
    )


def read_dump(lines: DataFrame, table: str) -> DataFrame:
    """The rows of every ``INSERT`` into ``table`` in a dump given as ``(line_no, line)``.

    Columns and types follow the table's contract; the statement's column
    list decides which value goes where, and a column that it leaves out is
    NULL. Raises ``DumpFormatError`` on an unknown layout or a tuple that does
    not parse, and a cast error on a value that does not fit its type.
    """
    unknown = lines.where(F.col("line").rlike(STATEMENT) & ~F.col("line").rlike(HEADER)).select("line_no").limit(5).collect()
    if unknown:
        raise DumpFormatError(f"statements of an unknown layout at lines {[r['line_no'] for r in unknown]}")
    fields = schema_of(table).fields
    tagged = _statement_of_each_line(lines)
    headers = tagged.where(F.col("header_no").isNotNull()).select(
        F.col("line_no").alias("statement_no"),
        F.lower(F.regexp_extract("line", HEADER, 1)).alias("table"),
        F.transform(
            F.split(F.regexp_extract("line", HEADER, 2), ","),
            lambda c: F.regexp_replace(F.trim(c), "`", ""),
        ).alias("columns"),
    )
    body = tagged.where(F.col("header_no").isNull() & F.ltrim("line").startswith("(")).join(headers, "statement_no", "left")
    body = body.where(F.col("table").isNull() | (F.col("table") == table.lower()))
    values = F.regexp_extract_all("line", F.lit(LITERAL), 0)
    checked = body.select(
        "statement_no",
        "line_no",
        "columns",
        F.col("table").isNull().alias("outside"),
        F.col("line").rlike(TUPLE).alias("parses"),
        F.rtrim("line").endswith(";").alias("last"),
        values.alias("values"),
    )
    _fail_on_bad_layout(checked, headers.where(F.col("table") == table.lower()))
    rows = checked.select(
        *[
            _unescape(F.get("values", F.array_position("columns", f.name).cast("int") - 1)).cast(f.dataType).alias(f.name)
            for f in fields
        ]
    )
    return rows


def _fail_on_bad_layout(checked: DataFrame, headers: DataFrame) -> None:
    """Raise when a tuple line does not parse or sits outside a statement, or a statement has gaps or no tuples."""
    per_statement = checked.groupBy("statement_no").agg(
        F.count(F.lit(1)).alias("tuples"),
        F.max("line_no").alias("last_line"),
        F.min(F.when(F.col("last"), F.col("line_no"))).alias("end_line"),
        F.count_if(~F.col("parses")).alias("bad_tuples"),
        F.count_if(F.size("values") != F.size("columns")).alias("bad_width"),
        F.count_if(F.col("outside")).alias("outside"),
    )
    per_statement = per_statement.join(headers.select("statement_no"), "statement_no", "full")
    problems = per_statement.where(
        (F.col("bad_tuples") > 0)
        | (F.col("bad_width") > 0)
        | (F.col("outside") > 0)
        | F.col("tuples").isNull()
        | F.col("end_line").isNull()
        | (F.col("end_line") != F.col("last_line"))
        | (F.col("tuples") != F.col("last_line") - F.col("statement_no"))
    ).limit(5).collect()
    if problems:
        raise DumpFormatError(f"dump text does not parse near statements: {[r.asDict() for r in problems]}")


def _literal(name: str, is_number: bool) -> Column:
    """A value as the dump holds it: bare numbers and NULL, all else quoted with backslash escapes."""
    text = F.col(f"`{name}`").cast("string")
    if not is_number:
        for plain, code in [("\\", "\\"), ("'", "'"), ('"', '"'), *((char, code) for code, char in ESCAPES.items())]:
            text = F.replace(text, F.lit(plain), F.lit(f"\\{code}"))
        text = F.concat(F.lit("'"), text, F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def write_dump(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write tables as dump text, ``(line_no, line)`` rows under ``folder``, and return that text.

    Each table is one statement, a header with its columns and then a tuple per
    row. Tuples are rendered and stored first, which fixes the part each stands
    in and its place there. Line numbers then follow from the number of rows in
    the parts before, so no task sees a whole table and none is sorted.
    """
    start, text = 1, []
    for table, rows in tables.items():
        fields = schema_of(table).fields
        values = F.concat_ws(",", *[_literal(f.name, isinstance(f.dataType, IntegralType)) for f in fields])
        place = F.monotonically_increasing_id()
        stored = f"{folder}/tuples/{table}"
        rows.select(values.alias("values"), F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("place")).write.parquet(stored)
        tuples = spark.read.parquet(stored)
        sizes = tuples.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
        before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        total = tuples.count()
        if not total:
            continue
        number = F.col("before") + F.col("place") + 1
        end = F.when(number == total, ");").otherwise("),")
        body = tuples.join(sizes.select("part", before.alias("before")), "part")
        text.append(body.select((number + start).alias("line_no"), F.concat(F.lit("("), "values", end).alias("line")))
        columns = ",".join(f"`{f.name}`" for f in fields)
        text.append(spark.createDataFrame([(start, f"insert into `{table}`({columns}) values")], "line_no bigint, line string"))
        start += total + 1
    lines = spark.createDataFrame([], "line_no bigint, line string")
    for part in text:
        lines = lines.unionByName(part)
    lines.write.parquet(f"{folder}/lines")
    return spark.read.parquet(f"{folder}/lines")
