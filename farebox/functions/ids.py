"""Generated driver ids.

Raw trip files carry no driver. Each row gets a repeatable id in 1..1000 that
depends only on its position in its file, so every reload of a file gives
the same ids and the same row keys, however Spark splits the file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DRIVER_SEED = 42
DRIVER_COUNT = 1000


def driver_id_from_row(source_row: Column, seed: int = DRIVER_SEED, drivers: int = DRIVER_COUNT) -> Column:
    """A uniform id in 1..drivers from the row position: md5 of 'seed:row'."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), source_row.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(drivers) + F.lit(1)).cast(
        "bigint"
    )
