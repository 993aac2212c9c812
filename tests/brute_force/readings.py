"""Reference implementations of the daily sensor job, sigma clipping and the room models."""

import statistics

from tests.brute_force.values import (
    truncate,
    parse_day_first_timestamp,
    is_finite,
    group_by,
    mean,
    quantile,
    too_long,
)


def filter_indoor(readings):
    return [
        r
        for r in readings
        if (r["out_in"] or "").lower() == "in" and is_finite(r["temp"])
    ]


def kept(readings):
    rows = filter_indoor(readings)
    if not rows:
        return []
    low, high = (quantile([r["temp"] for r in rows], prob) for prob in (0.05, 0.95))
    return [r for r in rows if low <= r["temp"] <= high]


def day_of(reading):
    timestamp = parse_day_first_timestamp(reading["noted_date"])
    return timestamp and timestamp.date()


def rank_daily_means(means):
    """Return (kind, rank, day, mean) for the five hottest and five coldest days in ``means``."""
    return [
        (kind, rank, day, means[day])
        for kind, sign in (("hottest", -1), ("coldest", 1))
        for rank, day in enumerate(
            sorted(means, key=lambda d: (sign * round(means[d], 9), d)), 1
        )
        if rank <= 5
    ]


def rank_days(readings):
    by_day = group_by(kept(readings), day_of)
    return rank_daily_means(
        {day: mean(r["temp"] for r in rows) for day, rows in by_day.items() if day}
    )


def clean(readings):
    return [
        (
            truncate(r["id"], 100),
            r["temp"],
            day_of(r),
            truncate(r["room_id"], 255),
            r["out_in"],
        )
        for r in kept(readings)
        if not too_long(r["id"], 100) and not too_long(r["room_id"], 255)
    ]


def clip(temps):
    remaining, n_passes = list(temps), 0
    while len(remaining) > 1:
        mean_temp, stddev = statistics.fmean(remaining), statistics.stdev(remaining)
        inliers = [t for t in remaining if abs(t - mean_temp) - 3 * stddev <= 1e-9]
        if len(inliers) == len(remaining):
            break
        remaining, n_passes = inliers, n_passes + 1
    return (
        len(temps),
        len(remaining),
        n_passes,
        mean(remaining),
        min(remaining),
        max(remaining),
    )


def clipped_rooms(readings):
    by_room = group_by(filter_indoor(readings), lambda r: r["room_id"])
    return [
        (k, *clip([r["temp"] for r in rows]))
        for k, rows in by_room.items()
        if k is not None
    ]


def filter_valid_history(history):
    with_room_and_date = [
        r for r in history if r["location"] is not None and r["noted_date"]
    ]
    return [r for r in with_room_and_date if is_finite(r["temp"])]


def adjusted_days(history):
    rows = filter_valid_history(history)
    by_day, by_room = (
        group_by(rows, lambda r, k=k: r[k]) for k in ("noted_date", "location")
    )
    room_offsets, day_levels = dict.fromkeys(by_room, 0.0), {}
    for _ in range(10):
        day_levels = {
            d: mean(r["temp"] - room_offsets[r["location"]] for r in by_day[d])
            for d in by_day
        }
        room_offsets = {
            k: mean(r["temp"] - day_levels[r["noted_date"]] for r in by_room[k])
            for k in by_room
        }
    return [
        (d, len(by_day[d]), mean(r["temp"] for r in by_day[d]), day_levels[d])
        for d in by_day
    ]


def build_room_curves(readings):
    valid_readings = [
        r for r in filter_indoor(readings) if r["room_id"] is not None and day_of(r)
    ]
    curves = []
    for room, rows in group_by(valid_readings, lambda r: r["room_id"]).items():
        buckets = group_by(
            rows, lambda r: parse_day_first_timestamp(r["noted_date"]).hour // 6
        )
        if len(buckets) == 4:
            curves.append(
                (
                    room,
                    *(quantile([r["temp"] for r in buckets[b]], 0.5) for b in range(4)),
                )
            )
    return curves


def build_room_day_documents(history):
    """Build the expected documents as parsed JSON values, keyed by (room, day)."""
    documents = {}
    for room, rows in group_by(
        filter_valid_history(history), lambda r: r["location"]
    ).items():
        by_day = group_by(
            sorted(rows, key=lambda r: r["id"]), lambda r: r["noted_date"]
        )
        for day, readings in by_day.items():
            records = [
                {
                    "id": r["device_id"],
                    "room_id/id": room,
                    "noted_date": str(day),
                    "temp": r["temp"],
                    "out/in": r["out_in"],
                }
                for r in readings
            ]
            documents[room, day] = {
                "filtered_data": records,
                "hottest_days": [],
                "coldest_days": [],
            }
        for kind, _, day, avg in rank_daily_means(
            {d: mean(r["temp"] for r in by_day[d]) for d in by_day}
        ):
            documents[room, day][f"{kind}_days"].append(
                {"noted_date": str(day), "avg_temp": avg}
            )
    return documents
