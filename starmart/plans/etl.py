"""Whole ETL jobs: build and validate the star, publish versions, reprocess years, load batches.

Every job is a sequence of lazy DataFrame plans and writes. Validation reads
back what was written, so a check sees the stored bytes, and every report is
a handful of rows per rule. Nothing but report rows reaches the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.contracts import DIMENSION_KEYS, STAR_TABLES
from starmart.functions.columns import TOTAL, date_key
from starmart.operators import quality, star
from starmart.sources import star_store

log = logging.getLogger(__name__)

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
QUARANTINE = "order_line_quarantine"
RESULT_SCHEMA = "table_name string, row_count bigint, status string"


def build_with_quarantine(src: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """The star, its rejected order lines, and the classified lines both come from.

    Order lines are classified once and persisted (memory, then disk), so the
    fact and the quarantine share one shuffle of the largest table. A lost
    executor only recomputes its own partitions from the lineage.
    """
    classified = star.classify_lines(src["orderdetails"], src["orderheaders"], src["customers"], src["products"])
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    countries = star.dim_countries(src["customers"], src["employees"], src["offices"])
    built = {
        "fact_orders": star.fact_from_classified(classified),
        "dim_customers": star.dim_customers(src["customers"], countries),
        "dim_products": star.dim_products(src["products"]),
        "dim_dates": star.dim_dates(src["orderheaders"]),
        "dim_countries": countries,
    }
    return built, star.quarantine_from_classified(classified), classified


def check_dimension_keys(written: dict[str, DataFrame]) -> DataFrame:
    """Surplus rows per dimension key: every dimension key must be unique."""
    parts = []
    for dim, (key, _) in DIMENSION_KEYS.items():
        wide = written[dim].groupBy(key).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias(key))
        parts.append(quality._report(wide, "dimension_key", dim))
    return quality._union(parts)


def validate_star(spark: SparkSession, root: str) -> DataFrame:
    """Every acceptance check of a written star, as one report."""
    parts = [quality.check_outputs(spark, root)]
    try:
        written = star_store.read_star(spark, root)
    except Exception as exc:  # an unreadable folder is already a failed output row
        log.error("star at %s cannot be read back: %s", root, str(exc).splitlines()[0])
        return parts[0]
    parts += [
        # The year layout's partition column is storage, not data: readers project it away.
        quality.check_schema({t: spark.read.parquet(f"{root}/{t}").drop(star_store.YEAR_COLUMN) for t in STAR_TABLES}),
        quality.check_fact_keys(written),
        quality.check_sales_amount(written["fact_orders"]),
        check_dimension_keys(written),
    ]
    return quality._union(parts)


def run_etl(
    spark: SparkSession,
    src: dict[str, DataFrame],
    root: str,
    dry_run: bool = False,
    partition_by_year: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Build, write and validate the star under ``root``.

    Returns ``(status, metrics)``: one ``(table_name, row_count, status)``
    row per star table, SUCCEEDED on every row when every check passes and
    FAILED on every row otherwise, and the load metrics recorded while
    writing. A dry run returns the table names with NULL counts and writes
    nothing. Rejected order lines are written to ``root/order_line_quarantine``.
    """
    if dry_run:
        return spark.createDataFrame([(t, None, None) for t in STAR_TABLES], RESULT_SCHEMA), None
    built, quarantine, classified = build_with_quarantine(src)
    try:
        metrics = star_store.write_observed(built, root, partition_by_year)
        quarantine.write.mode("overwrite").parquet(f"{root}/{QUARANTINE}")
    finally:
        classified.unpersist()
    report = validate_star(spark, root)
    code = quality.exit_code(report)
    status = SUCCEEDED if code == 0 else FAILED
    result = metrics.select("table_name", "row_count", F.lit(status).alias("status"))
    return result, metrics


# --- atomic publish ----------------------------------------------------------

COMMITS = "_commits"


def _marker_schema() -> str:
    return "version string, attempt string, table_name string, row_count bigint, sequence bigint"


def published_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every committed version's markers; empty when nothing was published yet."""
    return star_store.read_or_empty(spark, f"{root}/{COMMITS}/*", _marker_schema(), "json")


def visible_version(spark: SparkSession, root: str) -> DataFrame:
    """Marker rows of the visible version: the one published last."""
    markers = published_versions(spark, root)
    order = F.struct(F.coalesce("sequence", F.lit(0)).alias("sequence"), "version", "attempt")
    newest = markers.agg(F.max(order).alias("v")).select("v.version", "v.attempt")
    return markers.join(newest, ["version", "attempt"])


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five tables of the visible version, read whole."""
    marker = visible_version(spark, root).select("attempt").distinct().collect()
    if not marker:
        raise FileNotFoundError(f"no published version under {root}")
    return star_store.read_star(spark, marker[0]["attempt"])


def publish(spark: SparkSession, src: dict[str, DataFrame], root: str, version: str) -> DataFrame:
    """Publish ``version`` of the star under ``root`` so readers see all of it or none of it.

    Each attempt writes to its own new folder, ``root/v=<version>/<attempt>``,
    which no reader looks at. Only when the written tables pass validation
    is a commit marker written under ``root/_commits``, in one final step, with the next number in publish order; readers take the highest. A
    failed or stopped attempt leaves no marker, so the old version stays
    visible, and rerunning completes the publish. Publishing a version that
    is already committed changes nothing. Labels may be any text.

    Returns ``(table_name, version, row_count)`` of the version visible after the run.
    """
    committed = published_versions(spark, root).where(F.col("version") == version).limit(1).count() > 0
    if not committed:
        written = write_version(spark, src, root, version)
        if written is None:
            log.error("version %s failed validation and was not published", version)
        else:
            commit_version(spark, root, written)
    return visible_version(spark, root).select("table_name", "version", "row_count")


def write_version(spark: SparkSession, src: dict[str, DataFrame], root: str, version: str) -> DataFrame | None:
    """Write and validate the tables of a version in a new folder that no reader looks at.

    Returns a row per table for ``commit_version``, or ``None`` if a check failed.
    """
    attempt = f"{root}/v={version}/{uuid.uuid4().hex}"
    status, metrics = run_etl(spark, src, attempt)
    if status.where(F.col("status") != SUCCEEDED).limit(1).count():
        return None
    return metrics.select(F.lit(version).alias("version"), F.lit(attempt).alias("attempt"), "table_name", "row_count")


def commit_version(spark: SparkSession, root: str, written: DataFrame) -> None:
    """Make a written version the visible one."""
    last = published_versions(spark, root).agg(F.max("sequence")).first()[0]
    marker = written.withColumn("sequence", F.lit((last or 0) + 1).cast("bigint")).coalesce(1)
    marker.write.mode("errorifexists").json(f"{root}/{COMMITS}/{uuid.uuid4().hex}")


# --- reprocessing chosen years -----------------------------------------------


def reprocess(spark: SparkSession, src: dict[str, DataFrame], root: str, years: list[int], database: str) -> DataFrame:
    """Rebuild fact rows of ``years`` in place in a year-split star; other years stay as they were.

    The fact folder must use the year layout (``run_etl(..., partition_by_year=True)``).
    Rebuilt years are replaced with dynamic partition overwrite, so Spark
    rewrites only the chosen ``order_year`` folders; a chosen year with no
    rows left is cleared with a static-partition overwrite. Dimensions are
    rewritten whole. Only orders of these years, and their lines, are read and
    joined again. Running it twice with the same inputs gives the same star.
    Returns ``(order_year, row_count, total_sales)`` of the fact after the run.
    """
    years = sorted({int(y) for y in years})
    built = star.build_star(src)
    parts = [star.build_star(star.only_orders(src, dt.date(y, 1, 1), dt.date(y, 12, 31)))["fact_orders"] for y in years]
    fact_path = f"{root}/fact_orders"
    table = f"`{database}`.`fact_orders_years`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(f"{database}.fact_orders_years", path=fact_path, source="parquet")
    spark.catalog.recoverPartitions(f"{database}.fact_orders_years")
    fresh = star_store.with_order_year(reduce(DataFrame.unionByName, parts))
    columns = spark.table(table).columns
    present = {r[0] for r in fresh.select(star_store.YEAR_COLUMN).distinct().collect()}
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        star_store.spread_years(fresh.select(*columns)).write.insertInto(table, overwrite=True)
        empty = spark.createDataFrame([], spark.table(table).drop(star_store.YEAR_COLUMN).schema)
        empty.createOrReplaceTempView("starmart_no_fact_rows")
        for year in years:
            if year not in present:
                spark.sql(
                    f"INSERT OVERWRITE TABLE {table} PARTITION ({star_store.YEAR_COLUMN} = {year}) "
                    "SELECT * FROM starmart_no_fact_rows"
                )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    for dim in STAR_TABLES[1:]:
        star_store.write_table(built[dim], root, dim)
    return year_totals(spark.read.parquet(fact_path))


def year_totals(fact: DataFrame) -> DataFrame:
    """Rows and total sales per order year of a fact table."""
    year = (F.col("order_date_key") / 10000).cast("int")
    return fact.groupBy(year.alias("order_year")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("sales_amount").cast(TOTAL).alias("total_sales")
    )


# --- incremental batches -----------------------------------------------------

FACT_COLUMNS = [
    "order_id", "customer_id", "product_id", "order_date_key", "country_key",
    "quantity_ordered", "price_each", "sales_amount",
]


def load_increment(
    spark: SparkSession,
    batch: DataFrame,
    src: dict[str, DataFrame],
    fact_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Append a batch of order lines to the fact at ``fact_path``, never loading a line twice.

    The batch alone is validated (its rules, its orphans against the full
    parents, and lines already loaded) and failures are logged. Lines that
    meet the fact's conditions and are not yet in the fact (same values in
    all eight columns) are appended; rejected lines are appended to the
    quarantine unless already there. Of the fact, only files with dates of the
    batch's orders are read to find them. Returns one row: the fact's rows and
    total sales after the load, lines appended by this run, and distinct
    batch lines rejected.
    """
    orders = batch.select(F.col("orderNumber").alias("order_id")).distinct()
    dated = src["orderheaders"].join(orders, F.col("orderNumber") == F.col("order_id"), "left_semi")
    first, last = dated.agg(F.min(date_key("orderDate")), F.max(date_key("orderDate"))).first()
    existing = spark.read.parquet(fact_path).select(*FACT_COLUMNS).where(F.col("order_date_key").between(first, last)).join(orders, "order_id", "left_semi")
    loaded_keys = existing.select(F.col("order_id").alias("orderNumber"), F.col("product_id").alias("productCode"))
    report = quality.check_increment(batch, loaded_keys, src["orderheaders"], src["products"])
    quality.exit_code(report)
    classified = star.classify_lines(batch, src["orderheaders"], src["customers"], src["products"])
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    appended, rejected = Observation("appended"), Observation("rejected")
    try:
        new_rows = rows_not_in(star.fact_from_classified(classified), existing, FACT_COLUMNS)
        new_rows.observe(appended, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(fact_path)
        refused = star.quarantine_from_classified(classified).observe(rejected, F.count(F.lit(1)).alias("n"))
        seen = star_store.read_or_empty(spark, quarantine_path, refused.schema).select(*star.LINE_COLUMNS)
        rows_not_in(refused, seen, star.LINE_COLUMNS).write.mode("append").parquet(quarantine_path)
    finally:
        classified.unpersist()
    return spark.read.parquet(fact_path).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("sales_amount").cast(TOTAL).alias("total_sales")
    ).select(
        "fact_rows",
        "total_sales",
        F.lit(appended.get["n"]).cast("bigint").alias("appended"),
        F.lit(rejected.get["n"]).cast("bigint").alias("rejected"),
    )


def rows_not_in(rows: DataFrame, known: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that ``known`` does not hold with the same values, where NULL equals NULL."""
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in columns]
    return rows.alias("new").join(known.alias("known"), same, "left_anti")
