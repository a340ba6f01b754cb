"""Generate a small synthetic dataset in which nearly every row is an edge case.

Values are sampled from short lists, so ties, duplicates and boundary values are common.
The data is skewed: one route, one aircraft and one ID each account for about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

from legwork.operators.cleaning import DELAY_CAUSES
from tests.support import append_raw_file, parse_utc

VALID_CODES = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "GGG"]
DIRTY_CODES = [
    None,
    "",
    "NA",
    " aaa ",
    "\xa0BBB\t",
    "ccc",
    " nan ",
    "  ",
    "A,B",
    'Q"Q',
    "X\nY",
    "öru",
]
ARRIVAL_DAYS = ["2018-12-31", "2019-01-03", "2019-02-28", "2019-03-12", "2019-05-31"]
DIRTY_NUMBERS = [
    None,
    "",
    "NaN",
    "n/a",
    "1d",
    "0x1p3",
    "inf",
    "1e999",
    "1,204",
    "$ 9",
    "--1",
    "1 2",
    "7\n",
]
VALID_DATES = [
    "2019-01-01",
    "2019-1-2",
    "2019-02-28",
    "2019-03-09",
    "2019-03-10",
    "2019-03-31",
]
EDGE_CASE_DATES = [
    None,
    "NULL",
    "3/2/19",
    "2/30/19",
    "1/1/2019",
    "2019-02-29",
    "2019-03-10 02:30:00",
    "2019-03-31 23:59:59",
    "2019-04-01",
    "2018-12-31",
    " 2019-01-05",
    "2019-01-05T10:00:00",
]


class _RecordGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, typical_values, edge_cases=DIRTY_NUMBERS, odd_share=0.1):
        return self.random.choice(
            edge_cases if self.random.random() < odd_share else typical_values
        )

    def hot(self, hot_value, other_value):
        return hot_value if self.random.random() < 1 / 3 else other_value

    def instant(self):
        start = self.pick(ARRIVAL_DAYS, odd_share=0)
        return parse_utc(start) + timedelta(hours=self.random.randrange(0, 49, 12))

    def trip(self, airports):
        endpoints = [self.pick(airports, DIRTY_CODES) for _ in range(2)]
        origin, destination = self.hot(
            self.random.sample(VALID_CODES[:2], 2), endpoints
        )
        carrier = self.pick(["XA", "XA", "XB"], [None, "xa ", "XC"])
        return {"op_carrier": carrier, "origin": origin, "destination": destination}

    def leg(self):
        delays = ["-5", "0", "-0", "14", "15", "+15.0", "30", "60", " 61 ", "1.5e2"]
        dep_time = (
            f"{self.random.randrange(24):02d}{self.random.randrange(0, 60, 15):02d}"
        )
        return {
            "leg_id": self.hot(7, self.random.randrange(400)),
            "fl_date": self.pick(VALID_DATES, EDGE_CASE_DATES, 0.2),
            "op_carrier_fl_num": self.pick(["1", "01", "2", "3"]),
            "tail_num": self.hot(
                "T1", self.pick(["T2", "T3", "T4", "T5"], [None, " t1", "N/A"])
            ),
            **self.trip(VALID_CODES),
            "crs_dep_time": self.pick(
                [dep_time], ["2400", "0960", "930", "0800\n", None, "2359"]
            ),
            "dep_delay": self.pick(delays),
            "arr_delay": self.pick(delays),
            "cancelled": self.pick(
                ["0"], ["1", "1.0", " 1", "2", "-1", "0.7", "Y", None], 0.25
            ),
            "distance": self.pick(["100", "250", "400.5", "900", "0", "-3"]),
            "crs_elapsed_time": self.pick(["60", "75", "60.5", "0", "-30", "1500"]),
            **{
                cause: self.pick([None, "0", "12", "-4", "30.5"])
                for cause in DELAY_CAUSES
            },
            "occupancy_rate": self.pick(
                ["0", ".5", "0.75", "1.2", "1.21", "-0.25", "85"]
            ),
            "received_at": self.instant(),
        }

    def ticket(self):
        return {
            "itin_id": self.hot(7, self.random.randrange(300)),
            "year": self.pick(
                ["2019"], ["2019.0", "2018", "FY19", "2019.5", None, "1e30"]
            ),
            "quarter": self.pick(["1"], ["01", "2", "4", "7", "1.5", "Q1", None]),
            **self.trip([*VALID_CODES, "HHH", "III"]),
            "roundtrip": self.pick(
                ["1"], ["0", "1.9", "2", "-1", "yes", None, "1e30"], 0.25
            ),
            "passengers": self.pick(["1", "1", "2", "1.5", "0", "-1"]),
            "itin_fare": self.pick(
                ["100", "100", "110", "120.25"],
                [*DIRTY_NUMBERS, "0", "-50", "9e3"],
                0.3,
            ),
            "distance": self.pick(["200", "500", "1800"]),
            "received_at": self.instant(),
        }

    def revision(self, revision_id):
        change_kind = self.pick(
            ["upsert", "upsert", "delete"], [None, "UPSERT", "note"]
        )
        metadata = {
            "revision_id": revision_id,
            "change_kind": change_kind,
            "revised_at": self.instant(),
        }
        payload = (
            {"received_at": self.instant()} if change_kind == "delete" else self.leg()
        )
        return payload | metadata | {"leg_id": self.random.randrange(7, 450, 9)}

    def airport(self, code):
        return {
            "iata_code": code,
            "airport": self.pick(
                ["Alder", 'Birch, "Old"', " Cedar\r\nField ", "Élan\\"], [None, "NA"]
            ),
            "city": self.pick(["Alder", "Birch"], [None, ""], 0.3),
            "state": self.pick(["OR"], ["WA", "NA", None], 0.3),
            "country": self.pick(["US", "US", "CA"], [None]),
        }


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    generator = _RecordGenerator(seed)
    tables = {
        "flights": [generator.leg() for _ in range(900)],
        "tickets": [generator.ticket() for _ in range(700)],
        "flight_revisions": [
            generator.revision(revision_id) for revision_id in range(120)
        ],
        "airports": [
            generator.airport(code) for code in VALID_CODES[:5] * 3 + DIRTY_CODES
        ],
    }
    spoke_routes = [
        ("AAA", "HHH"),
        ("HHH", "AAA"),
        ("BBB", "HHH"),
        ("HHH", "BBB"),
        ("YYY", "ZZZ"),
    ]
    valid_fields = {"fl_date": VALID_DATES[0], "cancelled": "0", "distance": "10"}
    tables["flights"] += [
        generator.leg() | valid_fields | {"origin": a, "destination": b}
        for a, b in spoke_routes
    ]
    tables["route_openings"] = [
        generator.trip(VALID_CODES)
        | {
            "opening_id": i,
            "opening_date": generator.pick(VALID_DATES, EDGE_CASE_DATES, 0.3),
        }
        for i in range(30)
    ]
    tables["opening_flights"] = [generator.leg() for _ in range(100)]
    tables["opening_tickets"] = [
        generator.ticket()
        | {"travel_date": generator.pick(VALID_DATES, EDGE_CASE_DATES)}
        for _ in range(300)
    ]
    for name, records in tables.items():
        append_raw_file(data_dir, name, records)
        append_raw_file(data_dir, name, records[::10])
    catalog_entries = [
        ("flights", "FL_DATE", "datetime64[ns]"),
        ("flights", "distance", "object"),
        (" Flights", "DISTANCE ", " float64 "),
        ("flights", "CANCELLED", "bool"),
        ("tickets", "YEAR", "Int64"),
        ("tickets", "ITIN_FARE", "money"),
        ("airports", "CITY", "string"),
        ("airports", "CITY", None),
        ("flights", "LEG_ID", "int64"),
        (None, "ORIGIN", "object"),
    ]
    columns = ("entry_no", "table_name", "column_name", "dtype")
    append_raw_file(
        data_dir,
        "schema_catalog",
        [dict(zip(columns, (i, *entry))) for i, entry in enumerate(catalog_entries)],
    )
    header = "FL_DATE,ORIGIN,DEST\n"
    files = [
        {"file_id": i, "dataset": "flights", "file_name": "f", "csv_text": text}
        for i, text in enumerate([None, "", header, header + "2019-01-01,AAA\n"])
    ]
    append_raw_file(data_dir, "csv_files", files)
