"""Shifts and trips under way on made-up trips, against plain Python."""

import datetime as dt
import random

import pytest

from farebox import schema
from farebox.operators import shifts, versions
from tests.rows import V1, V2, stored_frame, stored_row

HOUR = dt.timedelta(hours=1)


def at(text):
    return dt.datetime.fromisoformat(f"2025-04-{text}")


def frame(spark, trips):
    return stored_frame(spark, [stored_row(d, str(s), str(e), 1.0, 5.0, V1, row_index=i) for i, (d, s, e) in enumerate(trips)])


def test_shifts_with_nested_touching_and_reversed_trips(spark):
    trips = [
        (1, at("01 08:00:30"), at("01 09:00:10")),
        (1, at("01 08:10:00"), at("01 08:20:00")),  # inside the first
        (1, at("01 09:00:20"), at("01 09:10:00")),  # begins in the minute in which the first ends
        (1, at("01 17:09:59"), at("01 17:05:00")),  # ends before its pickup, one second short of a break
        (1, at("02 01:09:59"), at("03 02:00:00")),  # exactly eight hours later, and over midnight
        (1, at("03 01:00:00"), at("03 01:30:00")),  # inside a trip of the day before
        (1, at("03 09:59:59"), at("03 10:00:01")),
        (2, at("01 23:59:59"), at("01 23:59:59")),
    ]
    found = sorted(tuple(r) for r in shifts.driver_shifts(frame(spark, trips)).collect())
    assert found == [
        (1, at("01 08:00:30"), at("01 17:09:59"), 4, 549, 70, 70 / 549),
        (1, at("02 01:09:59"), at("03 10:00:01"), 3, 1971, 1492, 1492 / 1971),
        (2, at("01 23:59:59"), at("01 23:59:59"), 1, 0, 0, None),
    ]


def random_trips(seed, drivers=3, size=400):
    draw = random.Random(seed)
    starts = {(draw.randint(1, drivers), at("01 00:00:00") + dt.timedelta(seconds=draw.randrange(60 * 86_400))) for _ in range(size)}
    longest = {0: 3_000, 1: 30_000, 2: 300_000}
    return [(d, s, s + dt.timedelta(seconds=draw.randint(-600, longest[draw.choice([0, 0, 0, 0, 1, 1, 2]) if draw.random() < 0.5 else 0]))) for d, s in sorted(starts)]


def expected_shifts(trips):
    found, minute = [], lambda t: int(t.timestamp() // 60)
    for driver in sorted({t[0] for t in trips}):
        current = None
        for _, start, end in sorted(t for t in trips if t[0] == driver):
            end = max(start, end)
            if current is None or start >= current[1] + 8 * HOUR:
                current = [start, end, 0, set()]
                found.append((driver, current))
            current[1] = max(current[1], end)
            current[2] += 1
            current[3].update(range(minute(start), minute(end)))
    return [(d, s, e, n, minute(e) - minute(s), len(busy)) for d, (s, e, n, busy) in found]


@pytest.mark.parametrize("seed", range(3))
def test_shifts_equal_a_walk_through_each_drivers_trips(spark, seed):
    trips = random_trips(seed)
    found = sorted(tuple(r)[:6] for r in shifts.driver_shifts(frame(spark, trips)).collect())
    assert found == expected_shifts(trips)


def test_trips_under_way_with_carried_and_quiet_hours(spark):
    trips = [
        (1, at("01 08:30:00"), at("01 12:00:00")),  # ends on the hour
        (2, at("01 08:45:00"), at("01 09:15:00")),
        (3, at("01 09:15:00"), at("01 09:30:00")),  # begins as another ends
        (4, at("01 20:00:00"), at("01 20:00:00")),
        (5, at("01 20:10:00"), at("01 20:00:00")),
    ]
    found = sorted(tuple(r) for r in shifts.trips_under_way_by_hour(frame(spark, trips)).collect())
    assert found == [(at("01 08:00:00"), 2, 0.75), (at("01 09:00:00"), 2, 1.5), (at("01 10:00:00"), 1, 1.0), (at("01 11:00:00"), 1, 1.0)]


def test_trips_under_way_keep_their_laws(spark):
    trips = random_trips(9)
    found = {r.hour_start: r for r in shifts.trips_under_way_by_hour(frame(spark, trips)).collect()}
    assert all(0 < r.mean_trips <= r.peak_trips for r in found.values())
    driven = sum(max(0, (e - s).total_seconds()) for _, s, e in trips) / 3600
    assert sum(r.mean_trips for r in found.values()) == pytest.approx(driven, rel=1e-9)
    for _, moment, end in trips:
        if end > moment:
            hour = moment.replace(minute=0, second=0)
            assert found[hour].peak_trips >= sum(s <= moment < e for _, s, e in trips)


def test_changes_bring_an_old_copy_up_to_date(spark):
    nan = float("nan")
    rows = [
        stored_row(1, "2025-04-01 10:00:00", "2025-04-01 10:10:00", nan, 10.0, V1, row_index=1),
        stored_row(1, "2025-04-01 10:00:00", "2025-04-01 10:10:00", nan, 10.0, V2, row_index=1),  # loaded again as it was
        stored_row(2, "2025-04-01 10:00:00", "2025-04-01 10:10:00", 1.0, 10.0, V1, row_index=2),
        stored_row(2, "2025-04-01 10:00:00", "2025-04-01 10:10:00", 1.0, 12.0, V2, row_index=2),
        stored_row(3, "2025-04-01 10:00:00", "2025-04-01 10:10:00", None, 10.0, V1, row_index=3),
        stored_row(3, "2025-04-01 10:00:00", "2025-04-01 10:10:00", nan, 10.0, V2, row_index=3),
        stored_row(4, "2025-04-01 10:00:00", "2025-04-01 10:10:00", 1.0, 10.0, V2, row_index=4),
        stored_row(5, "2025-04-01 10:00:00", "2025-04-01 10:10:00", 1.0, 10.0, V1, row_index=5),
    ]
    table = stored_frame(spark, rows + rows[3:4])
    changes = versions.changes_since(table, V1)
    assert sorted((r.driver_id, r.change) for r in changes.collect()) == [(2, "update"), (3, "update"), (4, "insert")]
    old = {r[:2]: r for r in map(tuple, versions.latest_as_of(table, V1).collect())}
    old |= {tuple(r)[1:3]: tuple(r)[1:] for r in changes.collect()}
    new = {r[:2]: r for r in map(tuple, versions.latest_view(table).collect())}
    assert {k: str(r[:-3]) for k, r in old.items()} == {k: str(r[:-3]) for k, r in new.items()}
    assert versions.changes_since(table, V2).collect() == []


def test_waits_belong_to_the_zone_of_the_trip_that_ended_last(spark):
    def trip(driver, start, end, begins_in, ends_in, index):
        row = dict(zip(schema.TABLE_NAMES, stored_row(driver, str(at(start)), str(at(end)), 1.0, 5.0, V1, row_index=index)))
        return tuple((row | {"pu_location_id": begins_in, "do_location_id": ends_in}).values())

    rows = [
        trip(1, "01 08:00:00", "01 10:00:00", 1, 7, 1),
        trip(1, "01 08:30:00", "01 09:00:00", 1, 8, 2),  # nested: the driver is free at ten, in zone 7
        trip(1, "01 10:10:30", "01 10:20:00", 7, 9, 3),
        trip(1, "01 10:20:00", "01 23:50:00", 9, 7, 4),  # no wait
        trip(1, "02 00:20:00", "02 00:10:00", 3, 5, 5),  # over midnight; ends before its pickup
        trip(1, "02 08:20:00", "02 09:00:00", 5, 5, 6),  # a break
        trip(2, "01 08:00:00", "01 08:10:00", 5, 5, 7),
    ]
    found = [tuple(r) for r in shifts.idle_time_by_zone(stored_frame(spark, rows)).collect()]
    assert found == [(7, 2, (10.5 + 30) / 2, 0.5)]
