"""Checks on raw files before and around a load.

All checks run as aggregations on the executors; only their small results
(one row per file or per check) reach the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox import schema
from farebox.functions import clean_name, year_month_key
from farebox.functions.casts import UINT8_MAX, UINT32_MAX, whole_in_range
from farebox.operators import cleaning, versions

KEPT_EXTRA = ("source_file", "source_row")


def column_mapping(spark: SparkSession, raws: Mapping[str, DataFrame]) -> DataFrame:
    """Every raw column of every table: its clean name and whether cleaning keeps it.

    Built from the tables' schemas alone; no rows are read.
    """
    rows = []
    for table, df in raws.items():
        for f in df.schema.fields:
            clean = clean_name(f.name)
            kept = clean in schema.CLEAN_TYPES or clean in KEPT_EXTRA
            rows.append((table, f.name, f.dataType.simpleString(), clean, kept))
    return spark.createDataFrame(
        rows, "table_name string, raw_name string, raw_type string, clean_name string, kept boolean"
    )


def _name_clashes(columns: list[str]) -> int:
    cleaned = [clean_name(c) for c in columns]
    return sum(1 for c in cleaned if cleaned.count(c) > 1)


def _missing_time_columns(columns: list[str]) -> int:
    return sum(
        1
        for cands in (cleaning.PICKUP_SOURCES, cleaning.DROPOFF_SOURCES)
        if not any(c in columns for c in cands)
    )


def _checked_columns(raw: DataFrame) -> dict[str, int]:
    """Id and code columns of a raw table, with the greatest value that cleaning accepts."""
    uppers = {}
    for c in raw.columns:
        if "_id" in clean_name(c) and c not in KEPT_EXTRA:
            uppers[c] = UINT32_MAX
        elif clean_name(c) in schema.SMALL_CODES:
            uppers[c] = UINT8_MAX
    return uppers


def _out_of_range(raw: DataFrame, column: str, upper: int) -> Column:
    """True where a value is present but not a whole number in 0..``upper``."""
    col = F.col(f"`{column}`")
    return F.coalesce(~whole_in_range(col, raw.schema[column].dataType, upper), F.lit(False)) & col.isNotNull()


def refused_files(raw: DataFrame) -> DataFrame:
    """Files with rows that stop cleaning: their number, and an error that names the columns and a value of each.

    Rows without valid times don't count, as cleaning drops them before it looks at
    other columns. One grouped pass over ids, codes and times.
    """
    pickup, dropoff, _, _ = cleaning.parsed_times(raw)
    checked = _checked_columns(raw)
    bad = {c: _out_of_range(raw, c, upper) for c, upper in checked.items()}
    any_bad = F.lit(False)
    for condition in bad.values():
        any_bad = any_bad | condition
    problems = []
    for c, condition in bad.items():
        found = F.min(F.when(condition, F.col(f"`{c}`").cast("string")))
        text = F.concat(F.lit(f"{c}: "), F.count_if(condition).cast("string"), F.lit(f" values out of range 0..{checked[c]} or not whole, such as "), found)
        problems.append(text)
    per_file = raw.where(pickup.isNotNull() & dropoff.isNotNull()).groupBy("source_file")
    return per_file.agg(F.count_if(any_bad).alias("bad_rows"), F.concat_ws("; ", *problems).alias("error_message")).where("bad_rows > 0")


def _row_violation_counts(raw: DataFrame, cab_type: str | None) -> list[Column]:
    """Counters of rows breaking the id, code and file-name checks."""

    def bad(upper: int) -> Column:
        any_bad = F.lit(False)
        for c, most in _checked_columns(raw).items():
            if most == upper:
                any_bad = any_bad | _out_of_range(raw, c, upper)
        return F.count_if(any_bad)

    cab = cab_type or "[a-z]+"
    file_ok = F.col("source_file").rlike(f"^{cab}_tripdata_[0-9]{{4}}-(0[1-9]|1[0-2])\\.parquet$")
    return [
        bad(UINT32_MAX).alias("id_range"),
        bad(UINT8_MAX).alias("code_range"),
        F.count_if(~F.coalesce(file_ok, F.lit(False))).alias("file_names"),
    ]


def validate_raw_table(table_name: str, raw: DataFrame, cab_type: str | None) -> DataFrame:
    """Five checks of one raw table against what cleaning needs.

    'time_columns' and 'name_clash' look at the schema; 'id_range',
    'code_range' and 'file_names' count violating rows in one pass. File
    names must name ``cab_type``; without one, any lower-case cab name passes.
    """
    counts = raw.agg(*_row_violation_counts(raw, cab_type))
    checks = [
        ("time_columns", F.lit(_missing_time_columns(raw.columns))),
        ("name_clash", F.lit(_name_clashes(raw.columns))),
        ("id_range", F.col("id_range")),
        ("code_range", F.col("code_range")),
        ("file_names", F.col("file_names")),
    ]
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table_name).alias("table_name"),
                        F.lit(name).alias("check_name"),
                        value.cast("bigint").alias("violations"),
                        (value == 0).alias("passed"),
                    )
                    for name, value in checks
                ]
            )
        )
    )


def file_violations(raw: DataFrame, cab_type: str | None) -> DataFrame:
    """Per raw file: the rows breaking the id, code and file-name checks.

    Schema problems (missing time columns, clashing names) concern every file
    of the table and are counted for each. One grouped pass over the rows.
    """
    schema_problems = _name_clashes(raw.columns) + _missing_time_columns(raw.columns)
    return raw.groupBy("source_file").agg(
        F.lit(schema_problems).cast("bigint").alias("schema_problems"), *_row_violation_counts(raw, cab_type)
    )


def validate_raw_files(raws: Mapping[str, DataFrame], cab_types: Mapping[str, str]) -> DataFrame:
    """``validate_raw_table`` for several tables; ``cab_types`` maps table to cab."""
    parts = [validate_raw_table(name, df, cab_types.get(name)) for name, df in raws.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ValidationError(ValueError):
    """A raw table failed a check that a load depends on."""


def require_valid(report: DataFrame) -> None:
    """Stop the load when any check failed; the report is a handful of rows."""
    failed = report.where(~F.col("passed")).select("table_name", "check_name", "violations").collect()
    if failed:
        detail = ", ".join(f"{r.table_name}.{r.check_name}={r.violations}" for r in failed)
        raise ValidationError(f"raw checks failed: {detail}")


def load_row_counts(raw: DataFrame) -> DataFrame:
    """Per raw file: rows read, rows dropped for invalid times, rows loaded."""
    pickup, dropoff, _, _ = cleaning.parsed_times(raw)
    dropped = pickup.isNull() | dropoff.isNull()
    return (
        raw.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(dropped).alias("rows_dropped"))
        .select(
            "source_file",
            F.col("rows_read").cast("bigint"),
            F.col("rows_dropped").cast("bigint"),
            (F.col("rows_read") - F.col("rows_dropped")).cast("bigint").alias("rows_loaded"),
        )
    )


def raw_duplicate_trips(raw: DataFrame) -> DataFrame:
    """Rows of one file equal in every raw column but ``source_row``.

    One output row per group of two or more: the smallest ``source_row`` and
    the group size. Copies are combined before the shuffle.
    """
    cols = [c for c in raw.columns if c != "source_row"]
    return (
        raw.groupBy(*[F.col(f"`{c}`") for c in cols])
        .agg(F.min("source_row").alias("first_row"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("source_file", F.col("first_row").cast("bigint"), F.col("copies").cast("bigint"))
    )


def data_quality_counts(prepared: DataFrame) -> DataFrame:
    """Per raw file, clean rows that are kept but suspicious.

    First groups identical clean rows (ignoring ``source_row`` and
    ``driver_id``), then sums per file, so repeats and the other counters come
    out of one two-level aggregation.
    """
    cols = [c for c in prepared.columns if c not in ("source_row", "driver_id")]
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    flags = {
        "reversed_trips": dropoff < pickup,
        "out_of_month": F.date_format(pickup, "yyyy-MM") != F.col("source_month"),
        "negative_fares": F.col("fare_amount") < 0,
        "zero_distance": F.col("trip_distance") == 0,
        "null_passenger_count": F.col("passenger_count").isNull(),
    }
    groups = prepared.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_file = groups.groupBy("source_file").agg(
        F.sum("_n").alias("clean_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0))).alias(name) for name, cond in flags.items()],
    )
    return per_file.select(
        "source_file",
        F.col("clean_rows").cast("bigint"),
        *[F.col(n).cast("bigint").alias(n) for n in flags],
        (F.col("clean_rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
    )


def partitions_touched(prepared: DataFrame) -> DataFrame:
    """Per raw file and pickup month: clean rows there, and whether it is the file's month."""
    month = year_month_key(F.col("pickup_datetime"))
    file_month = F.regexp_replace(F.col("source_month"), "-", "").try_cast("int")
    return (
        prepared.groupBy("source_file", month.alias(schema.PARTITION_COLUMN), file_month.alias("_file_month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(
            "source_file",
            schema.PARTITION_COLUMN,
            "rows",
            F.coalesce(F.col(schema.PARTITION_COLUMN) == F.col("_file_month"), F.lit(False)).alias(
                "in_file_month"
            ),
        )
    )


def load_conflicts(prepared: DataFrame, stored: DataFrame) -> DataFrame:
    """Per raw file: clean rows, rows whose key is already stored, and keys shared among clean rows.

    Clean rows are first counted per file and key, which Spark combines on
    the map side, so a key repeated many times in a load travels as one row
    per file and task. The per-key total across files is a window over at
    most one row per file. A key present in the stored table is exactly a
    key of its latest view, so stored keys are taken with a distinct rather
    than the view's window. Keys never span months, so only the months that
    the load touches are read from a stored table partitioned by month.
    """
    month = schema.PARTITION_COLUMN
    key = [month, *schema.TRIP_KEY]
    clean = prepared.withColumn(month, year_month_key(F.col("pickup_datetime")))
    touched = [r[0] for r in clean.select(month).distinct().collect()]
    stored_keys = (
        versions.with_month(stored).where(F.col(month).isin(touched)).select(*key).distinct().withColumn("_stored", F.lit(True))
    )
    per_file_key = clean.groupBy("source_file", *key).agg(F.count(F.lit(1)).alias("_n"))
    with_copies = per_file_key.withColumn("_clean_copies", F.sum("_n").over(Window.partitionBy(*key)))
    n = F.col("_n")
    return (
        with_copies.join(stored_keys, key, "left")
        .groupBy("source_file")
        .agg(
            F.sum(n).cast("bigint").alias("clean_rows"),
            F.sum(F.when(F.col("_stored"), n).otherwise(F.lit(0))).cast("bigint").alias("conflicting_rows"),
            F.sum(F.when(F.col("_clean_copies") > 1, n).otherwise(F.lit(0))).cast("bigint").alias("inner_conflicts"),
        )
    )
