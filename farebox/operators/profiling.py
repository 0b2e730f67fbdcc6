"""Column profiles: missing values, types and row counts.

Each profile is one aggregation pass with one counter per column, turned
into one output row per column with ``inline`` afterwards, so the cost is a
single scan with map-side partial counts, whatever the number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox import schema
from farebox.functions import is_missing


def _missing_counts(df: DataFrame, prefix: str = "_m") -> list[Column]:
    return [
        F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"{prefix}{i}")
        for i, f in enumerate(df.schema.fields)
    ]


def null_counts(rows: DataFrame) -> DataFrame:
    """Per column, in table order: rows whose value is null (or NaN for floats)."""
    fields = rows.schema.fields
    counts = rows.agg(*_missing_counts(rows))
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("column_position"),
                        F.lit(f.name).alias("column_name"),
                        F.col(f"_m{i}").cast("bigint").alias("null_count"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )


def schema_profile(rows: DataFrame) -> DataFrame:
    """Per column: position, name, simple type name, non-missing count, row count."""
    fields = rows.schema.fields
    counts = rows.agg(F.count(F.lit(1)).alias("_rows"), *_missing_counts(rows))
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("column_position"),
                        F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        (F.col("_rows") - F.col(f"_m{i}")).cast("bigint").alias("non_null_count"),
                        F.col("_rows").cast("bigint").alias("row_count"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )


#: Where a row that was read from a file stands.
PLACE = ("_metadata.file_path", "_metadata.row_index")


def sampled_profile(rows: DataFrame, fraction: float = 0.01, seed: int = 42, place: tuple[str, ...] = ()) -> DataFrame:
    """Share of missing values per column, estimated from a Bernoulli sample.

    Each row enters the sample independently with probability ``fraction``. With ``place``, columns
    that tell all rows apart (``PLACE`` for rows read from files), a hash of them and the seed
    decides, so the same seed gives the same sample however Spark splits the input. Only sampled
    rows reach the aggregation, so the pass costs little more than the scan.
    """
    fields = rows.schema.fields
    if place:
        draw = F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(1_000_000_000))
        sample = rows.where(draw < round(fraction * 1_000_000_000))
    else:
        sample = rows.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = sample.agg(F.count(F.lit(1)).alias("_rows"), *_missing_counts(rows))
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col("_rows").cast("bigint").alias("sampled_rows"),
                        F.try_divide(F.col(f"_m{i}").cast("double"), F.col("_rows").cast("double")).alias(
                            "null_fraction"
                        ),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )


def profile_months(prepared: DataFrame) -> DataFrame:
    """Per cab type, source month and clean column: type, rows and missing values.

    Grouped by file (cab type and month) in one pass; a column the file lacks
    is null in every clean row and so counts every row as missing.
    """
    fields = [f for f in prepared.schema.fields if f.name in schema.CLEAN_NAMES]
    counts = prepared.groupBy("cab_type", "source_month").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    return counts.select(
        "cab_type",
        "source_month",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(schema.CLEAN_NAMES.index(f.name) + 1).alias("column_position"),
                        F.lit(f.name).alias("column_name"),
                        F.lit(schema.CLEAN_TYPES[f.name]).alias("data_type"),
                        F.col("_rows").cast("bigint").alias("row_count"),
                        F.col(f"_m{i}").cast("bigint").alias("null_count"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ),
    )
