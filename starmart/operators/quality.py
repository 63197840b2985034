"""Declarative data-quality checks.

Every check returns the same report shape, one row per rule including the
rules that pass: ``(check, table_name, subject, observed, severity, passed)``.
Rules come from ``starmart.contracts``. Checks on one table are computed in
a single aggregation over it, and each report is a handful of rows, so
combining reports never moves data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.contracts import (
    BUSINESS_RULES,
    DIMENSION_KEYS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    SOURCE_TABLES,
    STAR_TABLES,
    required_columns,
    schema_of,
    text_limits,
)
from starmart.operators.star import by_room
from starmart.session import new_run_folder

log = logging.getLogger(__name__)

REPORT_SCHEMA = "check string, table_name string, subject string, observed bigint, severity string, passed boolean"


def _rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _report(wide: DataFrame, check: str, table: str, severity: str = "error") -> DataFrame:
    """Turn a one-row aggregate (one column per subject) into report rows that pass at zero."""
    long = wide.unpivot([], [F.col(f"`{c}`").alias(c) for c in wide.columns], "subject", "observed")
    return long.select(
        F.lit(check).alias("check"),
        F.lit(table).alias("table_name"),
        "subject",
        F.col("observed").cast("bigint").alias("observed"),
        F.lit(severity).alias("severity"),
        (F.col("observed") == 0).alias("passed"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_tables(spark: SparkSession, present: list[str], expected: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """One row per expected table: observed 1 when a table of that name (any case) is present."""
    have = {t.lower() for t in present}
    return _rows(spark, [("expected_table", t, t, int(t.lower() in have), "error", t.lower() in have) for t in expected])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for every table, repeats included."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t, df in tables.items()]
    )


def check_min_rows(tables: dict[str, DataFrame], minimums: dict[str, int]) -> DataFrame:
    """Fail tables holding fewer rows than their minimum."""
    parts = []
    for t, lo in minimums.items():
        n = tables[t].agg(F.count(F.lit(1)).alias("observed"))
        parts.append(
            n.select(
                F.lit("min_rows").alias("check"),
                F.lit(t).alias("table_name"),
                F.lit(str(lo)).alias("subject"),
                F.col("observed").cast("bigint"),
                F.lit("error").alias("severity"),
                (F.col("observed") >= lo).alias("passed"),
            )
        )
    return _union(parts)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL key matches no parent value exactly, for every foreign key."""
    parts = []
    for fk in FOREIGN_KEYS:
        if fk.child_table not in tables or fk.parent_table not in tables:
            continue
        child = tables[fk.child_table].select(F.col(fk.child_column).alias("k")).where(F.col("k").isNotNull())
        parent = tables[fk.parent_table].select(F.col(fk.parent_column).alias("k")).distinct()
        wide = child.join(parent, "k", "left_anti").agg(F.count(F.lit(1)).alias(fk.subject))
        parts.append(_report(wide, "fk_orphans", fk.child_table))
    return _union(parts)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows minus distinct primary-key values, per source table."""
    parts = []
    for t, keys in PRIMARY_KEYS.items():
        if t not in tables:
            continue
        subject = ",".join(keys)
        wide = tables[t].groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias(subject))
        parts.append(_report(wide, "duplicate_keys", t))
    return _union(parts)


def _row_check_items(table: str, families: tuple[str, ...]) -> list[tuple[str, str, str, F.Column]]:
    """``(check, subject, severity, count)`` for every row-level rule of ``table`` in ``families``."""
    items = []
    if "not_null" in families and table in SOURCE_TABLES:
        items += [("not_null", c, "error", F.count_if(F.col(c).isNull())) for c in required_columns(table)]
    if "max_length" in families:
        items += [
            ("max_length", c, "error", F.count_if(F.char_length(F.col(c)) > limit))
            for t, c, limit in text_limits()
            if t == table
        ]
    if "business_rule" in families:
        for r in BUSINESS_RULES:
            if r.table == table:
                broken = ~F.coalesce(F.expr(r.predicate), F.lit(r.null_passes))
                items.append(("business_rule", r.name, r.severity, F.count_if(broken)))
    return items


def row_checks(tables: dict[str, DataFrame], families: tuple[str, ...] = ("not_null", "max_length", "business_rule")) -> DataFrame:
    """Every row-level rule of every table, each table scanned once by a single aggregation."""
    parts = []
    for t, df in tables.items():
        items = _row_check_items(t, families)
        if not items:
            continue
        wide = df.agg(*[count.alias(f"c{i}") for i, (_, _, _, count) in enumerate(items)])
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(check).alias("check"),
                        F.lit(subject).alias("subject"),
                        F.col(f"c{i}").cast("bigint").alias("observed"),
                        F.lit(severity).alias("severity"),
                    )
                    for i, (check, subject, severity, _) in enumerate(items)
                ]
            )
        )
        parts.append(
            wide.select(rows.alias("r")).select(
                "r.check",
                F.lit(t).alias("table_name"),
                "r.subject",
                "r.observed",
                "r.severity",
                (F.col("r.observed") == 0).alias("passed"),
            )
        )
    return _union(parts)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs per required column, one aggregation per table."""
    return row_checks({t: df for t, df in tables.items() if t in SOURCE_TABLES}, ("not_null",))


def check_types(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values longer than their declared length, counted in characters."""
    return row_checks(tables, ("max_length",))


def check_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each named rule; a NULL outcome passes unless the rule says otherwise."""
    return row_checks(tables, ("business_rule",))


def check_schema(tables: dict[str, DataFrame], expected: tuple[str, ...] = STAR_TABLES) -> DataFrame:
    """One row per contract column (1 when missing or of another type) and per extra column.

    Nullability is ignored, since Parquet reads every column back as nullable.
    """
    rows = []
    for t in expected:
        want = {f.name: f.dataType for f in schema_of(t).fields}
        have = {f.name: f.dataType for f in tables[t].schema.fields} if t in tables else {}
        for c, typ in want.items():
            bad = int(have.get(c) != typ)
            rows.append(("schema", t, c, bad, "error", bad == 0))
        for c in have:
            if c not in want:
                rows.append(("schema", t, c, 1, "error", False))
    spark = next(iter(tables.values())).sparkSession if tables else SparkSession.getActiveSession()
    return _rows(spark, rows)


def check_outputs(spark: SparkSession, root: str, expected: tuple[str, ...] = STAR_TABLES) -> DataFrame:
    """Try to read each output folder; an unreadable or missing one is a failed row, not an error."""
    parts = []
    for t in expected:
        try:
            n = spark.read.parquet(f"{root}/{t}").agg(F.count(F.lit(1)).alias("observed"))
            parts.append(
                n.select(
                    F.lit("output_exists").alias("check"),
                    F.lit(t).alias("table_name"),
                    F.lit(t).alias("subject"),
                    F.col("observed").cast("bigint"),
                    F.lit("error").alias("severity"),
                    F.lit(True).alias("passed"),
                )
            )
        except Exception as exc:  # a missing folder fails analysis before any job runs
            log.warning("output %s unreadable: %s", t, str(exc).splitlines()[0])
            parts.append(_rows(spark, [("output_exists", t, t, 0, "error", False)]))
    return _union(parts)


def check_fact_keys(star: dict[str, DataFrame]) -> DataFrame:
    """The fact has rows, and each of its dimension keys is non-NULL and resolves.

    Rows are counted per key before they meet the dimension, so both sides have a row per key.
    """
    fact = star["fact_orders"]
    rows = fact.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit("fact_rows").alias("check"),
        F.lit("fact_orders").alias("table_name"),
        F.lit("fact_orders").alias("subject"),
        F.col("observed").cast("bigint"),
        F.lit("error").alias("severity"),
        (F.col("observed") > 0).alias("passed"),
    )
    parts = [rows]
    for dim, (dim_key, fact_key) in DIMENSION_KEYS.items():
        keys = star[dim].select(F.col(dim_key).alias("k")).distinct()
        used = fact.groupBy(F.col(fact_key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        unresolved = used.join(by_room(keys), "k", "left_anti")  # NULL keys never match, so they count
        parts.append(_report(unresolved.agg(F.coalesce(F.sum("n"), F.lit(0)).alias(fact_key)), "fact_key", "fact_orders"))
    return _union(parts)


def check_sales_amount(fact: DataFrame) -> DataFrame:
    """Stored rows whose sales_amount is not exactly quantity_ordered * price_each."""
    expected = F.col("quantity_ordered") * F.col("price_each")
    wide = fact.agg(F.count_if(~F.col("sales_amount").eqNullSafe(expected)).alias("quantity_ordered*price_each"))
    return _report(wide, "sales_amount", "fact_orders")


def check_increment(batch: DataFrame, existing: DataFrame, orderheaders: DataFrame, products: DataFrame) -> DataFrame:
    """Validate a batch of order lines only: row rules, orphans against full parents, lines already loaded.

    The batch is written once to the shared folder for all checks. Existing lines are first reduced to
    the batch's orders, so a large table is shuffled by order and no further.
    """
    spark = batch.sparkSession
    folder = new_run_folder(spark, "batch-checks")
    batch.write.parquet(folder)
    batch = spark.read.parquet(folder)
    rules = [r for r in BUSINESS_RULES if r.table == "orderdetails"]
    wide = batch.agg(*[F.count_if(F.expr(r.predicate).isNotNull() & ~F.expr(r.predicate)).alias(r.name) for r in rules])
    parts = [_report(wide, "batch_rule", "orderdetails")]
    for col, parent, pcol in (("orderNumber", orderheaders, "orderNumber"), ("productCode", products, "productCode")):
        keys = parent.select(F.col(pcol).alias(col)).distinct()
        orphans = batch.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
        parts.append(_report(orphans.agg(F.count(F.lit(1)).alias(col)), "batch_orphans", "orderdetails"))
    same_orders = existing.join(batch.select("orderNumber").distinct(), "orderNumber", "left_semi")
    pairs = same_orders.select("orderNumber", "productCode").distinct()
    loaded = batch.join(pairs, ["orderNumber", "productCode"], "left_semi")
    parts.append(_report(loaded.agg(F.count(F.lit(1)).alias("orderNumber,productCode")), "batch_loaded", "orderdetails"))
    return _union(parts)


def gate(*reports: DataFrame) -> DataFrame:
    """One verdict row over the union of reports: exit code 1 when any error check failed."""
    allr = _union(list(reports))
    return allr.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if((F.col("severity") == "error") & ~F.col("passed")).alias("failed_errors"),
        F.count_if((F.col("severity") == "warn") & ~F.col("passed")).alias("failed_warnings"),
    ).select("checks", "failed_errors", "failed_warnings", (F.col("failed_errors") > 0).cast("int").alias("exit_code"))


def exit_code(*reports: DataFrame) -> int:
    """Log every failed check and return 1 if any error check failed, else 0.

    Only report rows reach the driver: one per rule, never data rows.
    """
    failed = _union(list(reports)).where(~F.col("passed")).collect()
    for r in failed:
        level = logging.ERROR if r["severity"] == "error" else logging.WARNING
        log.log(level, "check failed: %s %s %s observed=%s", r["check"], r["table_name"], r["subject"], r["observed"])
    return int(any(r["severity"] == "error" for r in failed))


def source_checks(
    spark: SparkSession, tables: dict[str, DataFrame], present: list[str], minimums: dict[str, int]
) -> list[DataFrame]:
    """The reports of every source check, ready for ``gate`` and ``exit_code``."""
    source = {t: df for t, df in tables.items() if t in SOURCE_TABLES}
    return [
        check_tables(spark, present),
        check_min_rows(source, minimums),
        check_foreign_keys(tables),
        check_unique(source),
        row_checks(source),
    ]
