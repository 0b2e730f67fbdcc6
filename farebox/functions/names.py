"""Raw column names to clean names."""

from __future__ import annotations

import re

# Raw spellings whose generic rewrite would not give the clean name we store.
NAME_ALIASES: dict[str, str] = {
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "lpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
}

_CAPITAL_RUN = re.compile(r"([A-Z]+)")


def snake_case(name: str) -> str:
    """Put '_' before each run of capitals, lower-case, drop one leading '_'.

    ``VendorID`` gives ``vendor_id`` and ``Airport_fee`` gives ``airport_fee``.
    """
    out = _CAPITAL_RUN.sub(r"_\1", name).lower()
    return out[1:] if out.startswith("_") else out


def clean_name(name: str) -> str:
    """The clean name of a raw column, aliases first, then ``snake_case``."""
    if name in NAME_ALIASES:
        return NAME_ALIASES[name]
    if name in ("source_file", "source_row"):
        return name
    return snake_case(name)
