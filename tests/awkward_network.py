"""Generate a small bus network that covers a wide range of edge cases and data quality issues.

All data, including the malformed text, is synthetic.
"""

import datetime
import json
import random
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from stopclock.functions.clock import LOCAL_ZONE, WEEKDAYS
from stopclock.sources import schemas
from tests.support import create_arrow_table

NAN = float("nan")
TEXTS = [
    "Pier",
    "pier",
    " Pier ",
    "Ünïcode 🚌",
    "Ａ",
    'a "b", c',
    "two\nlines",
    "back\\slash",
    "",
    "NA",
    None,
]
CODES = [
    "0",
    "1",
    "1",
    "2",
    " 1",
    "01",
    "1.0",
    "1.5",
    "x",
    "-1",
    "40000",
    "",
    "None",
    None,
]

# Daylight saving time starts on the second of these dates.
DAYS = [datetime.date(2025, 3, day) for day in (8, 9, 10, 11, 14)]


def write_edge_case_network(folder):
    """Write all raw tables as Parquet."""
    chance = random.Random(7)
    trips = _generate_trips(chance)
    stop_times = _generate_stop_times(chance, trips)
    tables = [
        (schemas.ROUTES, _generate_routes(chance)),
        (schemas.TRIPS, trips),
        (schemas.STOP_TIMES, _with_duplicates(chance, stop_times)),
        (schemas.STOPS, _generate_stops(chance)),
        (schemas.CALENDAR, _generate_calendar(chance)),
        (
            schemas.CALENDAR_DATES,
            _with_duplicates(chance, _generate_calendar_dates(chance)),
        ),
        (
            schemas.VEHICLE_POSITIONS,
            _with_duplicates(
                chance,
                [_generate_vehicle_position(chance, stop_times) for _ in range(900)],
            ),
        ),
        (
            schemas.VEHICLE_FEED,
            _with_duplicates(
                chance, _generate_feed_messages(chance, _generate_vehicle_entity)
            ),
        ),
        (
            schemas.TRIP_UPDATE_FEED,
            _with_duplicates(
                chance, _generate_feed_messages(chance, _generate_trip_update_entity)
            ),
        ),
        (schemas.WEATHER_DAILY, _generate_daily_weather()),
        (schemas.WEATHER_RESPONSES, _generate_weather_responses(chance)),
        (
            schemas.SCORING_REQUESTS,
            _with_duplicates(
                chance,
                [_generate_request(chance, request_id) for request_id in range(80)],
            ),
        ),
    ]
    for table, rows in tables:
        pq.write_table(
            create_arrow_table(table.ddl, rows), folder / f"{table.name}.parquet"
        )


def _with_duplicates(chance, rows):
    all_rows = rows + chance.choices(rows, k=len(rows) // 5)
    return chance.sample(all_rows, len(all_rows))


def _random_fields(chance, **choices):
    return {name: chance.choice(values) for name, values in choices.items()}


def _generate_routes(chance):
    routes = [
        ("1", "1", "3"),
        ("01", "1", " 3"),
        ("2", "1 ", "3.0"),
        ("3", "🚌", "03"),
        ("4", "Ａ", "3"),
        ("school bus", None, "3"),
        ("CTBUS2", "NA", "3"),
        ("UNKNOWN", "UNKNOWN", "3"),
        ("School 5", "5", "3"),
        ("CTBUS", "6", "3"),
        ("tram", "7", "0"),
        ("odd", "8", "abc"),
        ("NA", "9", "3"),
    ]
    columns = ("route_id", "route_short_name", "route_type")
    return [
        dict(zip(columns, route))
        | _random_fields(chance, route_long_name=TEXTS, route_desc=TEXTS)
        for route in routes
    ]


def _generate_trips(chance):
    bus_route_ids = ["1", "01", "2", "3", "4", "school bus", "CTBUS2", "UNKNOWN"]
    route_ids = bus_route_ids * 3 + ["School 5", "CTBUS", "tram", "NA", "?"]
    trip_ids = [str(i) for i in range(100, 140)] + ["007", "7", "A.0", "null", "é,\n"]
    choices = {
        "trip_headsign": TEXTS,
        "direction_id": CODES,
        "bikes_allowed": CODES,
        "wheelchair_accessible": CODES,
    }
    return [
        {"trip_id": trip_id}
        | _random_fields(chance, route_id=route_ids, service_id="abcdefg?", **choices)
        for trip_id in trip_ids
    ]


def _generate_stop_times(chance, trips):
    stop_times = []
    for trip_id in [trip["trip_id"] for trip in trips[1:]] + ["ghost"]:
        scheduled_sec = chance.choice([5400, 25200, 25200, 61200, 85800, 100000])
        stop_sequences = [
            str(i) for i in range(chance.choice([0, 1]), chance.choice([1, 6, 9, 12]))
        ]
        for stop_sequence in stop_sequences + chance.sample(
            ["03", "20.0", "-2", "x", "40000"], chance.choice([0, 0, 2])
        ):
            scheduled_sec += chance.choice([0, 120, 240])
            hours = scheduled_sec // 3600
            minutes = scheduled_sec // 60 % 60
            seconds = scheduled_sec % 60
            times = [f"{hours:02}:{minutes:02}:{seconds:02}"] * 16 + [
                f" {hours}:{minutes}:{seconds} "
            ] * 4
            times += ["12:xx:00", "07:05", "7:05:00\n", "", None]
            stop_ids = [f"s{i}" for i in range(60)] + ["hub"] * 30 + ["NULL"] * 3
            fields = _random_fields(
                chance,
                arrival_time=times,
                departure_time=times,
                stop_id=stop_ids,
                pickup_type=CODES,
            )
            stop_times.append(
                {
                    "trip_id": trip_id,
                    "stop_sequence": stop_sequence,
                    "due": scheduled_sec,
                }
                | fields
            )
    return stop_times


def _generate_stops(chance):
    coordinates = [
        40.1,
        40.2,
        40.3,
        40.4,
        40.5,
        40.6,
        40.7,
        40.8,
        NAN,
        float("inf"),
        None,
    ]
    choices = {"stop_name": TEXTS, "stop_lat": coordinates, "stop_lon": coordinates}
    return [{"stop_id": f"s{i}"} | _random_fields(chance, **choices) for i in range(55)]


def _generate_calendar(chance):
    date_ranges = {
        "a": ("20250301", "20250401"),
        "b": ("20250302", "20250310"),
        "c": ("20250303", "20250230"),
        "d": ("20250309", "20250401"),
        "e": ("2025-03-01", "20250401"),
        "f": ("20250312", "20250309"),
        "g": ("20250304", "99991231"),
    }
    weekday_flags = dict.fromkeys(WEEKDAYS, ["1"] * 8 + CODES)
    return [
        {"service_id": service_id, "start_date": start, "end_date": end}
        | _random_fields(chance, **weekday_flags)
        for service_id, (start, end) in date_ranges.items()
    ]


def _generate_calendar_dates(chance):
    dates = ["20250308", "20250309", "20250310", "20250312", "20250501", "20250399"]
    exception_types = ["1", "2", " 1", "2.0", "0", "x"]
    return [
        (service_id, date, chance.choice(exception_types))
        for service_id in "abcde?"
        for date in chance.sample(dates, 3)
    ]


def _random_snapshot_ts(chance, day):
    timestamps = [
        f"{day}T07:30:00+00:00",
        f"{day}T20:00:02.922211+00:00",
        f"{day}T23:30:00-03:00",
        f"{day}T07:59:59",
    ]
    return chance.choice(timestamps * 4 + ["yesterday"])


def _generate_vehicle_position(chance, stop_times):
    stop_time = chance.choice(stop_times[: len(stop_times) * 9 // 10])
    day = chance.choice(DAYS)
    noon = datetime.datetime.combine(day, datetime.time(12), ZoneInfo(LOCAL_ZONE))
    delay_sec = chance.choice([-540, -301, -300, -60, 0, 0, 17, 60, 240, 300, 301, 540])
    epoch_sec = int(noon.timestamp()) - 43200 + stop_time["due"] + delay_sec
    stop_sequence = int(float(stop_time["stop_sequence"].replace("x", "99")))
    return {
        "snapshot_id": chance.randrange(25),
        "snapshot_ts": _random_snapshot_ts(chance, day),
        "feed_ts": epoch_sec,
    } | _random_fields(
        chance,
        vehicle_id=["v1", "v2", "V1", "", "NA", "🚌", "Ａ", None],
        trip_id=[stop_time["trip_id"]] * 12
        + [stop_time["trip_id"] + ".0"] * 3
        + ["", None],
        route_id=["1", "2", "UNKNOWN", "", None],
        start_date=[f"{day:%Y%m%d}"] * 6 + ["20250230", "2025039", None],
        current_stop_sequence=[stop_sequence] * 15 + [70000, None],
        vehicle_timestamp=[epoch_sec] * 9 + [None],
        current_status_name=["STOPPED_AT", "IN_TRANSIT_TO", "ALL", "", None],
        occupancy_label=["EMPTY", "FULL", "FULL", "full", "NA", "", None],
        speed_mph=[0.0, 3.5, 12.25, 19.0, 31.5, 252.77, NAN, None],
        latitude=[40.2, 0.0, NAN, None],
        stop_id=["s1", "", None],
    )


def _generate_feed_messages(chance, entity_factory):
    def generate_entities():
        return [
            chance.choice([entity_factory(chance)] * 8 + [{"id": "bare"}, None])
            for _ in range(chance.randrange(14))
        ]

    return [
        {
            "snapshot_id": snapshot_id,
            "snapshot_ts": _random_snapshot_ts(chance, chance.choice(DAYS)),
        }
        | _random_fields(
            chance,
            header=[{"timestamp": 1741500000}, {}, None],
            entity=[generate_entities()] * 8 + [[], None],
        )
        for snapshot_id in range(40)
    ]


def _random_optional_fields(chance, **choices):
    return chance.choice([_random_fields(chance, **choices)] * 5 + [None])


def _generate_descriptors(chance):
    vehicle_ids = ["v1", " v1", "x_schedBased", "schedbased", "", None]
    trip = _random_optional_fields(
        chance,
        trip_id=["100", "101.0", "", None],
        route_id=[*"abcdefgh", "", None],
        start_date=["", "x"],
    )
    return {
        "trip": trip,
        "vehicle": _random_optional_fields(chance, id=vehicle_ids, label=vehicle_ids),
    }


def _generate_vehicle_entity(chance):
    float_values = [0.0, 0.4, 0.45, 7.3, -1.5, NAN, None]
    int_values = [0, 1, 2, 3, 6, 9, -1, None]
    position = _random_optional_fields(
        chance,
        latitude=float_values,
        longitude=float_values,
        bearing=float_values,
        speed=float_values,
    )
    fields = _random_fields(
        chance,
        stop_id=TEXTS,
        **dict.fromkeys(
            [
                "current_stop_sequence",
                "current_status",
                "occupancy_status",
                "timestamp",
            ],
            int_values,
        ),
    )
    return {
        "id": "e",
        "vehicle": _generate_descriptors(chance) | {"position": position} | fields,
    }


def _generate_trip_update_entity(chance):
    def generate_stop_time_update():
        event_choices = {
            "delay": [0, 0, -45, 301, 2**31 - 1, None],
            "time": [0, 1741500000, None],
        }
        events = {
            name: _random_optional_fields(chance, **event_choices)
            for name in ("arrival", "departure")
        }
        return chance.choice(
            [_random_fields(chance, stop_id=TEXTS, stop_sequence=[0, 4, None]) | events]
            * 8
            + [None]
        )

    updates = chance.choice(
        [[generate_stop_time_update() for _ in range(chance.randrange(4))]] * 6 + [None]
    )
    return {
        "id": chance.choice(["e", "", None]),
        "trip_update": _generate_descriptors(chance) | {"stop_time_update": updates},
    }


def _generate_daily_weather():
    weather_by_day = {1: (0.1, 60, 40), 2: (0.11, 55, None), 3: (NAN, None, 30)}
    weather_by_day |= {8: (0.5, 50, 45), 9: (None, 62, 41), 10: (0, 70, 40)}
    return [
        (datetime.date(2025, 3, day), *measurements)
        for day, measurements in weather_by_day.items()
    ]


def _generate_weather_responses(chance):
    dates = [f"{day}T00:00:00" for day in DAYS[:-1]] + [
        "2025-03-12",
        "2025-02-30",
        "2025-06-01T00:00:00",
        5,
        None,
    ]
    datatypes = ["PRCP", "TMAX", "TMIN", "SNOW", "prcp"]
    values = [0.1, 0.11, 61, "7", True, None]
    choices = {"date": dates, "datatype": datatypes, "value": values}
    well_formed_bodies = [
        json.dumps(
            {
                "results": [
                    _random_optional_fields(chance, **choices) for _ in range(12)
                ]
                + [3]
            }
        )
        for _ in range(8)
    ]
    valid_body = json.dumps(
        {"results": [{"date": "2025-03-13", "datatype": "PRCP", "value": 9}]}
    )
    return list(
        enumerate(
            [
                valid_body[:-1],
                valid_body + " and more",
                f"[{valid_body}]",
                "{}",
                '{"results": 4}',
                "",
                None,
                *well_formed_bodies,
            ]
        )
    )


def _generate_request(chance, request_id):
    return {"request_id": request_id} | _random_fields(
        chance,
        route_short_name=["1", "1", "1 ", "🚌", "UNKNOWN", "nowhere", None],
        hour_of_day=[0, 8, 17, None],
        is_weekend=[0, 1, None],
        is_rush_hour=[0, 1, None],
        direction_id=[0, 1, None],
        occupancy_label=["EMPTY", "FULL", "Packed", None],
        current_status_name=["STOPPED_AT", "FLYING", None],
        speed_mph=[0.0, 25.0, 1e308, NAN, None],
        stop_position_pct=[0.0, 0.5, 0.3125, 1.0, NAN, None],
    )
