"""Export of clean trips to a relational database over JDBC.

Rows go out in batches of 50,000 statements per round trip. Each raw file
group is sent with only the columns that group has, so the database fills
the others with its own defaults. The write is at-least-once: a retried task
sends its rows again, and the target must settle repeats (for example by
keeping the newest row per key).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

BATCH_SIZE = 50_000


def export_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = BATCH_SIZE,
    max_connections: int | None = None,
) -> None:
    """Append ``rows`` to ``table`` at ``url``, naming only ``rows``' columns.

    ``max_connections`` caps the number of concurrent connections by
    coalescing to that many write tasks.
    """
    out = rows if max_connections is None else rows.coalesce(max_connections)
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option(
        "batchsize", batch_size
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()

