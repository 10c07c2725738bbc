"""Small synthetic multi-site dataset of edge cases. Malformed payloads are intentional.

It oversamples cases that are rare in real data: values exactly on thresholds, duplicate timestamps
and clock jumps at midnight, both DST transitions, sequence numbers that cross chunk boundaries,
and polls whose captures have different timestamps.
"""

import random
from datetime import timedelta

from meterlake.schema import (
    COUNTERS,
    HOT_WATER,
    OUTDOOR_SERIES,
    RETURN_SERIES,
    SUPPLY_SERIES,
    TEMPERATURES,
    VALUES,
)
from tests.building import at, make_dump_text, make_poll_frames, words

# (site ID, start time, polling period in seconds, number of polls)
HISTORIES = (
    (-3, "2024-10-26 22:30", 60, 260),
    (0, "2025-03-17 00:00", 3600, 362),
    (7, "2025-03-29 23:00", 900, 200),
    (2**40, "2025-02-26 12:00", 40_000, 72),
    (11, "2025-03-31 23:00", 60, 1),
)
SILENT_SITE, NEW_SITE = 12, 13

MALFORMED_WORDS = (
    None,
    [],
    [65535],
    [32768],
    [32640, 0],
    [65408, 0],
    [32704, 0],
    [32640, 1],
)
EDGE_CASE_WORDS = ([0, 1], [32768, 0], [32639, 65535], [16968, 0, 1, 2, 3])
MALFORMED_TEXTS = (
    None,
    "",
    "\n",
    "YES",
    make_dump_text(""),
    make_dump_text("-"),
    make_dump_text("+5"),
    make_dump_text("1.5"),
    make_dump_text("١٢"),
    make_dump_text(123456789),
    make_dump_text("5\r"),
    make_dump_text("5=6"),
    make_dump_text(7).replace(" t=", "  t="),
    make_dump_text(7)[:45],
)
EDGE_CASE_TEXTS = (
    make_dump_text(85000),
    make_dump_text(-7, "NO"),
    make_dump_text(-99999999, "yes"),
    make_dump_text("-0", "NO\r"),
    make_dump_text("62 junk"),
    make_dump_text(1500).rstrip("\n"),
    make_dump_text(1500) + "\n",
    make_dump_text(1500) + make_dump_text(2500),
    make_dump_text(1500).replace("t=", "🌡é"),
)


def _make_history(
    rng: random.Random, site: int, start: str, period: int, num_polls: int
) -> list[dict]:
    values = dict.fromkeys(VALUES, 0.5) | dict.fromkeys(TEMPERATURES, 5.0)
    stuck_polls = dict.fromkeys(TEMPERATURES, 0)
    rows = []
    seq = rng.choice([-70_000, 65_500])
    heating_polls = 0
    for poll in range(num_polls):
        seq += rng.choice([1, 1, 2, 30, 9_000])
        jitter = rng.choices(
            [0, 1, 4, 5, 6, -period, 29 - period, -50 * period], [60] + [3] * 7
        )[0]
        heating_polls = (
            heating_polls - 1 if heating_polls else rng.choice([0] * 60 + [1, 2, 5])
        )
        for name in VALUES:
            if name == HOT_WATER and heating_polls:
                values[name] += max(1, period // 500)
            elif name in TEMPERATURES:
                stuck_polls[name] = (
                    stuck_polls[name] - 1
                    if stuck_polls[name]
                    else rng.choice([0] * 40 + [9, 14])
                )
                values[name] += 0 if stuck_polls[name] else rng.choice([-1, 0, 1]) / 16
            elif name in COUNTERS:
                values[name] = (
                    0.125
                    if rng.random() < 0.01
                    else values[name] + rng.randrange(9) / 8
                )
            elif "voltage" in name and (poll == 0 or rng.random() < 0.3):
                values[name] = rng.choice([190.0, 206.95, 207.0, 230.25, 253.0, 253.05])
            elif "power" in name and rng.random() < 0.3:
                values[name] = rng.choice([0.0, 0.5, 0.625, 2.5, 3.0])
        row = values | {
            "aussentemperatur": values["aussentemperatur"] + poll // 40,
            "delta_time": rng.choice(
                [period, period + 0.5, period + 1, 30, 29.9, 0, -5, None]
            ),
            "delta_total_energy_1": rng.randrange(9) / 8,
        }
        for name in rng.sample(VALUES, 2):
            spurious_value = 0.0 if name in COUNTERS else rng.choice([80.0, 85.0])
            row[name] = rng.choice([None, spurious_value, row[name], row[name]])
        row |= {"site_id": site, "seq": seq, "time": at(start, poll * period + jitter)}
        rows += [row] * rng.choice([1] * 12 + [2, 4])
    return rows


def _device_id(site: int, sensor_index: int) -> str:
    return f"28-0a0b0c0d{site % 256:02x}{sensor_index:02x}"


def _topic(site: int, sensor_index: int) -> str:
    return f"{sensor_index:02X}{site % 256:02X}0D0C0B0A"


def _make_captures(
    rng: random.Random, readings: list[dict]
) -> tuple[list[dict], list[dict]]:
    sampled = rng.sample(readings, 24)
    polls = [(r["site_id"], r["seq"], r["time"]) for r in sampled[:4]]
    polls += [
        (r["site_id"], r["seq"], r["time"] + timedelta(seconds=9)) for r in sampled[4:8]
    ]
    polls += [
        (r["site_id"], r["seq"], r["time"] + timedelta(days=3)) for r in sampled[8:12]
    ]
    polls += [
        (r["site_id"], r["seq"] + rng.choice([-1, 1]), r["time"]) for r in sampled[12:]
    ]
    polls += [
        (r["site_id"], r["seq"], at("2025-04-03"))
        for r in readings
        if r["site_id"] == 11
    ]
    for site in (0, 7, NEW_SITE):
        polls += [
            (site, 10**7 + i, at("2025-04-01 23:56", 60 * (i % 9))) for i in range(12)
        ]

    frames, dumps = [], []
    for site, seq, start in polls:
        poll = {
            "site_id": site,
            "seq": seq,
            "time": start + timedelta(microseconds=999_999),
        }
        responses = make_poll_frames(seq, poll["time"], 0, site)
        responses = [
            frame | {"words": words(rng.uniform(-1, 400))} for frame in responses
        ]
        if rng.random() < 0.2:
            responses[rng.randrange(30)]["words"] = rng.choice(MALFORMED_WORDS)
        if rng.random() < 0.1:
            responses = responses[: rng.choice([1, 29])]
        retry_time = start - timedelta(seconds=rng.choice([0, 0, 0.5, 90, 90_000]))
        retry_overrides = {
            "words": rng.choice(MALFORMED_WORDS + EDGE_CASE_WORDS),
            "time": retry_time,
        }
        extra_frame_overrides = rng.choice(
            [{"meter": 3}, {"address": 2, "words": [40_000]}, {}]
        )
        frames += [
            *responses,
            rng.choice(responses) | retry_overrides,
            responses[0] | extra_frame_overrides,
        ]
        for sensor_index in [*range(6), rng.randrange(8)]:
            valid_texts = [make_dump_text(rng.randrange(-9999, 99999))]
            texts = rng.choices(
                [valid_texts, MALFORMED_TEXTS, EDGE_CASE_TEXTS], [20, 2, 5]
            )[0]
            dump = poll | {
                "device_id": _device_id(site, sensor_index),
                "payload": rng.choice(texts),
            }
            dumps += [dump] * rng.choice([1, 1, 2])
    unregistered_dump = {
        "site_id": SILENT_SITE,
        "time": at("2024-10-27 01:30"),
        "device_id": "not  listed",
    }
    for seq, text in enumerate(MALFORMED_TEXTS + EDGE_CASE_TEXTS):
        dumps.append(unregistered_dump | {"seq": seq, "payload": text})
    return frames, dumps


def _make_messages(rng: random.Random) -> list[dict]:
    rows = []
    for site, start in ((-3, "2024-10-26 23:20"), (7, "2025-03-30 23:20")):
        for topic in (
            *(_topic(site, sensor_index) for sensor_index in range(5)),
            "",
            None,
            "ä",
        ):
            seconds = 0
            for _ in range(50):
                seconds += rng.choice(
                    [0, 0.5, 30, 60, 60, 60, 120, 149.999, 150, 150.001, 400]
                )
                payload = rng.choice(
                    [None, 85.0, *(rng.randrange(800) / 16 for _ in range(9))]
                )
                row = {
                    "site_id": site,
                    "time": at(start, round(seconds, 3)),
                    "topic": topic,
                }
                rows += [row | {"payload": payload}] * rng.choice([1, 1, 1, 2])
    return rows


def _make_log_lines() -> list[str]:
    device = _device_id(0, 0)
    timestamp = "2025-01-15--13-05-09"
    timestamps = (
        *("2024-10-27--01-59-59", "2024-10-27--02-00-00", "2024-10-27--02-59-59"),
        *("2024-10-27--03-00-00", "2025-03-30--02-00-00", "2025-03-30--03-00-00"),
        *("2025-03-09--02-30-00", "2025-02-29--00-00-00", "2025-01-15--24-00-00"),
        *("2025-01-15--23-59-60", "2025-1-15--13-05-09", "2025-01-15 13:05:09"),
        *("1970-01-01--00-00-05", "9999-12-31--23-59-59"),
    )
    values = (
        "0",
        "-0",
        "0.00",
        "-.06",
        ".06",
        "99999.99",
        "100000.00",
        "1.5",
        "1,50",
        "",
        "+1.50",
    )
    line = f"{timestamp}  {device}  21.50"
    return [
        *(f"{text}  {device}  -3.12" for text in timestamps),
        *(f"{timestamp}  {device}  {text}" for text in values),
        *(line + suffix for suffix in ("", "", "\r", "\r\r", "\n", " ", line)),
        *(line.upper(), line.replace("  ", "   "), line[:30], "", "\r", "x" * 5000),
    ]


def _make_export_lines(existing_time: str) -> list[str]:
    def make_line(time: str, first_value: str = "1.5", num_fields: int = 40) -> str:
        return ",".join(
            [time, first_value, *(f"{index}.25" for index in range(2, num_fields))]
        )

    numbers = (
        r"\N",
        "-0",
        "1e-3",
        "2E+2",
        "1e999",
        "nan",
        "inf",
        "",
        " 1",
        "1.",
        ".5",
        "+1",
        "1d",
    )
    times = ("0000-00-00 00:00:00", "2025-02-30 00:00:00", "2025-03-01 24:00:00")
    times += (r"\N", "2025-3-1 00:00:00")
    return [
        *(
            make_line(f"2025-03-01 00:00:{second:02}", text)
            for second, text in enumerate(numbers)
        ),
        *(make_line(text) for text in times),
        *(
            make_line("2025-03-30 02:30:00", str(count), count)
            for count in (33, 34, 35, 39, 40, 41)
        ),
        *map(
            make_line,
            ("2025-03-09 02:30:00", "1582-10-10 00:00:00", "9999-12-31 23:59:59"),
        ),
        make_line("2025-03-02 00:00:00") + "\n",
        make_line(existing_time),
        ",".join(["time", *VALUES]),
        "",
    ]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate shuffled rows for each input table, keyed by table name."""
    rng = random.Random(seed)
    readings = [row for history in HISTORIES for row in _make_history(rng, *history)]
    for seq, hour in enumerate((17, 18, 19)):
        readings.append(
            {"site_id": SILENT_SITE, "seq": seq, "time": at(f"2025-03-31 {hour}:00")}
        )
    frames, dumps = _make_captures(rng, readings)
    existing_time = next(row["time"] for row in readings if row["site_id"] == 0)
    exports = _make_export_lines(f"{existing_time:%Y-%m-%d %H:%M:%S}")

    malformed_ids = [f" {_device_id(-3, 2)}", "broken", _device_id(-3, 4) + "\n"]
    devices_by_site = {
        -3: [_device_id(-3, 0).upper(), _device_id(-3, 1), *malformed_ids],
        0: [_device_id(0, sensor_index) for sensor_index in range(6)],
        7: [_device_id(7, sensor_index) for sensor_index in (0, 1, 1)],
    }
    routes = [
        (0, OUTDOOR_SERIES),
        (0, OUTDOOR_SERIES),
        (3, OUTDOOR_SERIES),
        (1, SUPPLY_SERIES),
        (1, "Kreis Süd/OG=1%"),
        (2, RETURN_SERIES),
        (3, RETURN_SERIES),
        (3, SUPPLY_SERIES),
    ]
    rules = [
        {"site_id": site, "topic": _topic(site, sensor_index), "measurement": name}
        for site in (-3, 7)
        for sensor_index, name in routes
    ]
    rules += [
        {"site_id": 7, "topic": topic, "measurement": ""}
        for topic in (f" {_topic(7, 4).lower()}", "", "Ä")
    ]
    dates = [None, "2025-03-24", "2025-03-24", "2025-03-31", "2025-03-04", "2020-01-01"]
    rows_by_table = {
        "readings": readings,
        "register_frames": frames,
        "w1_dumps": dumps,
        "sensor_messages": _make_messages(rng),
        "log_lines": [{"site_id": 0, "line": line} for line in _make_log_lines()],
        "export_lines": [
            {"site_id": site, "line": line} for site in (0, 1) for line in exports
        ],
        "sensors": [
            {"site_id": site, "device_id": device, "measurement": name}
            for site, device_ids in devices_by_site.items()
            for device, name in zip(device_ids, TEMPERATURES)
        ],
        "route_rules": rules,
        "setting_changes": [
            {"change_id": i, "site_id": 0, "valid_from": text and at(text).date()}
            for i, text in enumerate(dates)
        ],
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table
