"""Generate a small test dataset with colliding keys and mostly edge-case values.

All data is synthetic, including the deliberately corrupted text.
"""

import json
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedhouse.feeds import (
    AUCTION_LEAF_COLUMNS,
    AUCTION_FIELD_GROUPS,
    LISTING_LEAF_COLUMNS,
    LISTING_FIELD_GROUPS,
)
from feedhouse.schemas import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(19,2)": pa.decimal128(19, 2),
    "array<string>": pa.list_(pa.string()),
    "array<struct<field_name:string,field_value:string>>": pa.list_(
        pa.struct({"field_name": pa.string(), "field_value": pa.string()})
    ),
}

VINS = [
    f"1A{maker}CD23E{serial % 10}FG{serial:06d}"
    for maker in "BCD"
    for serial in range(6)
]
DEALERS = ["0000007", "007", "7", "0000102", "0000103"]
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "\\N",
    "01234",
    " padded ",
    'say "hi"',
    '"',
    '""',
    "a,b^c",
    "#note",
    "é 🚗",
]
TEXTS += [
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash\\n",
    "ends with \\",
    "﻿mark",
    "tab\t",
]
MAKES = [None, "", "  ", "Ford", " FORD ", "ford\t", "Kia", "kia", "Škoda", "Newco"]
MODELS = [
    None,
    "",
    " ",
    "GT",
    "gt ",
    "GT",
    "GT",
    "GT",
    "GT",
    "GTI",
    "Rio",
    "Rio",
    "Rio",
    "Ríó",
]
PRICES = [
    None,
    "",
    "0",
    "-5",
    "Call",
    "9995",
    "9995.00",
    " 9495.25 ",
    "9495.255",
    "1.2e4",
    "+8000.",
    ".5",
    "7000",
]
FILE_FRAGMENTS = [
    '"',
    '"',
    '""',
    "\n",
    "\n",
    "\r",
    "\r\n",
    "a",
    "a",
    "é",
    "\x85",
    " ",
    "\\n",
    "^",
]
NEW_YEAR = datetime(2024, 1, 1)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to `folder` as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, columns in TABLES.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


class EdgeCaseTableGenerator(random.Random):
    """Generate rows for every table by sampling from small pools of edge-case values."""

    def vin(self, vins: list[str] = VINS) -> str | None:
        vin = self.choice(vins)
        return self.choice(
            [vin] * 12
            + [
                vin.lower(),
                f" {vin}",
                vin[:16],
                vin[:16] + "O",
                "0" * 17,
                " ",
                "",
                None,
            ]
        )

    def integer(self, bad: bool = False) -> str | None:
        values = [
            None,
            "",
            "0",
            "-3",
            "+5",
            " 12 ",
            "007",
            "2147483647",
            *map(str, self.sample(range(90), 8)),
        ]
        return self.choice(
            values + ["12.0", "1_204", "N/A", " ", "7\n", "2147483648", "٣"] * bad
        )

    def time(self, day: date, bad: bool = False) -> str:
        formats = [
            "{}",
            "{}",
            "{} 00:00:00",
            " {} ",
            "{}T00:00:00Z",
            "{}T23:30:00.25-05:00",
            "{} 10:00:00+23:00",
        ]
        return self.choice(
            formats + ["2024-02-30", "{} 24:00:00", "{}T10:00", "{}Z"] * bad
        ).format(day)

    def day(self, min_offset: int = 0, max_offset: int = 27) -> date:
        return NEW_YEAR.date() + timedelta(days=self.randint(min_offset, max_offset))

    def listing(self, bad: bool) -> dict:
        return {name: self.choice(TEXTS) for name in LISTING_LEAF_COLUMNS} | {
            "classifiedadid": self.choice(
                [None, "", "1", "2", "3", "4", "5", "6", str(self.randrange(60))]
            ),
            "stocknumber": self.choice(
                [None, "", " ", f"s{self.randrange(400)}", f" S{self.randrange(400)}"]
            ),
            "vehicleyear": self.choice(["2019", "2019", "2020", self.integer(bad)]),
            "vehiclemake": self.choice(MAKES),
            "vehiclemodel": self.choice(MODELS),
            "vin": self.vin(VINS[:14]),
            "vehiclestatus": self.choice(
                ["Active", "Active", "Active", "Deleted", "deleted", "", None]
            ),
            "listingprice": self.choice(PRICES),
            **{name: self.integer(bad) for name in ("searchviews", "detailviews")},
            **{
                name: self.integer(bad=True)
                for name in ("numberofphotos", "currentage", "totalcontacts")
            },
        }

    def report(self, bad: bool) -> dict:
        lot_rng = EdgeCaseTableGenerator(self.randrange(45))
        day = lot_rng.day(0, 3)
        keys = {
            "auction_id": lot_rng.choice([None, "", "L1", "L2"]),
            "vin": lot_rng.vin(VINS[8:]),
            "auction_start_date": lot_rng.choice(
                [None, "2020-01-01", lot_rng.time(day)]
            ),
            "auction_end_date": lot_rng.choice([None, "", lot_rng.time(day, bad)]),
            "channel": lot_rng.choice([None, "", "Lane"]),
            "auction_location": lot_rng.choice([None, "North"]),
            "sale_date": self.choice(
                [f"1/{day.day}/2024"] * 4
                + [f"{day:%m/%d/%Y} ", None]
                + ["2/30/2024"] * bad
            ),
        }
        bool_values = [None, "", "1", "0", "On", "of", "TR", " yes ", "n", "False"] + [
            "o",
            "truely",
        ] * bad
        details = {
            **{
                name: self.choice(bool_values)
                for name in ("as_is", "certified", "has_air_conditioning", "salvage")
            },
            **{
                name: self.choice([None, "1", " 1 ", "0", "true"])
                for name in ("frame_damage", "prior_paint")
            },
            **{name: self.integer(bad) for name in ("model_year", "sale_year")},
            "buy_now_price": self.choice(
                [price for price in PRICES if bad or price != "Call"] + ["1e17"] * bad
            ),
            "mileage": self.choice(
                [None, "1", "-500000", "500000", "9000000000", "42000"]
            ),
            "odometer_units": self.choice([None, "", " mi ", "hr", "km", "MI", " "]),
            "images": self.choice([None, "", "u1", "u1||||u2", "u1|||||u2||||"]),
            "make_id": self.choice([*MAKES, "Lotco"]),
            "model_id": self.choice([*MODELS, "G"]),
        }
        return (
            {name: self.choice(TEXTS) for name in AUCTION_LEAF_COLUMNS} | details | keys
        )

    def fields(self) -> list[tuple[str, str | None]]:
        names = [
            "leads",
            "Leads",
            "a.b",
            "we`ird, name",
            "VIN",
            "dealer_id",
            "position",
            "extras",
            "",
        ]
        return [
            (self.choice(names), self.choice(TEXTS)) for _ in range(self.randrange(4))
        ]

    def staged(self, num_batches: int, max_samples: int, row_factory) -> list[dict]:
        """Generate staged batches whose batch IDs, timestamps and row IDs are ordered independently."""
        rows = []
        for batch_id in self.sample(range(-5, 1000), num_batches):
            day = self.day()
            dealer = self.choice(DEALERS)
            bad = self.random() < 0.2
            staged_at = datetime(day.year, day.month, day.day) + timedelta(
                hours=self.choice([0, 6, 48, 54, 96, 120])
            )
            for _ in range(self.randint(1, max_samples)):
                metadata = {
                    "batch_id": batch_id,
                    "staged_at": staged_at,
                    "dealer_id": self.choice([dealer] * 9 + ["9"]),
                }
                rows += [metadata | row_factory(day, bad)] * self.choice([1, 1, 1, 2])
        return [
            row | {"row_id": row_id}
            for row, row_id in zip(rows, self.sample(range(10**15), len(rows)))
        ]

    def with_followers(self, listings: list[dict]) -> list[dict]:
        """Append three copies of the first batch: one reversed, and two with values corrupted as if by an export."""
        first_batch = [
            row for row in listings if row["batch_id"] == listings[0]["batch_id"]
        ]
        corrupted = {
            "report_date": "2024-01-30",
            "vehicleyear": "2019.0",
            "searchviews": " 1_204",
            "detailviews": "N/A",
        }
        copies = [row | {"batch_id": 2000} for row in reversed(first_batch)]
        copies += [row | corrupted | {"batch_id": 2001} for row in first_batch]
        copies += [
            row | corrupted | {"batch_id": 2002, "detailviews": "12,04"}
            for row in first_batch
        ]
        return listings + [
            row | {"row_id": row_id} for row_id, row in enumerate(copies, 10**15)
        ]

    def staged_listing(self, day: date, bad: bool) -> dict:
        return self.listing(bad) | {
            "report_date": self.choice([self.time(day, bad)] * 12 + ["", None])
        }

    def staged_stats(self, day: date, bad: bool) -> dict:
        extras = [
            {"field_name": name, "field_value": value} for name, value in self.fields()
        ]
        return {
            "report_date": self.choice([self.time(day, bad)] * 12 + [""]),
            "vin": self.vin(VINS[:6]),
            "vdps": self.integer(bad),
            "srps": self.integer(bad),
            "extras": self.choice(
                [extras, extras, None, [None, {"field_value": "nameless"}, *extras]]
            ),
        }

    def entry(self, feed: str, bad: bool):
        if feed == "vin_stats":
            entry = {
                "vin": self.vin(),
                "vdps": self.choice([4, self.integer(bad)]),
                "srps": 12,
                "date": "1999-01-01",
            }
            entry |= dict(self.fields()) | {
                "score": self.choice([12.5, True, None, [1, 2], {"a": 0.5}])
            }
        elif feed == "listings":
            row = self.listing(bad) | {"conversionrate": 6.1}
            entry = {
                group: {name: row[name.lower()] for name in names}
                for group, names in LISTING_FIELD_GROUPS.items()
            }
        else:
            images = [
                {"largeUrl": "u^1"},
                {"largeUrl": None},
                None,
                3,
                {"largeUrl": "u2"},
            ]
            row = self.report(bad) | {
                "images": self.choice([None, [], images]),
                "seller_types": self.choice(
                    [None, [], [None], ["Fleet", None, "Lease"], "Fleet"]
                ),
            }
            entry = {
                group: {name: row[column] for name, column in names.items()}
                for group, names in AUCTION_FIELD_GROUPS.items()
            }
        if feed != "vin_stats" and self.random() < 0.2:
            entry[self.choice(list(entry))] = self.choice([None, {}, "none", [], 0])
        return self.choice([entry] * 15 + [None, 5, "text", [entry], {}])

    def body(self, feed: str, num_entries: int, bad: bool) -> str:
        entries = [self.entry(feed, bad) for _ in range(num_entries)]
        envelopes = {
            "listings": {"TotalMetricsResult": {"vehicleDetailsResult": entries}},
            "vin_stats": {"vin_stats": entries},
            "auctions": {
                "totalListings": num_entries,
                "listings": entries or self.choice([[], None, "none"]),
            },
        }
        body = json.dumps(
            envelopes[feed],
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, 1]),
        )
        # DuckDB only returns nested JSON minified, so strip its whitespace. The page tests cover unminified values.
        return re.sub(
            r'(?<="score": )[\[{][^\]}]*', lambda match: "".join(match[0].split()), body
        )

    def request(self, feed: str) -> list[tuple[int, int | None, str | None]]:
        """Generate the responses to one request as (page number, status, body) tuples in arrival order."""
        bad = self.random() < 0.15
        num_pages = 1 if feed == "vin_stats" else self.randint(0, 3)
        pages = [
            (page, self.choice([200, 500, None]), self.body(feed, 6, bad))
            for page in range(1, num_pages + 1)
        ]
        pages.append(
            (num_pages + 1, 404, self.body(feed, 0 if feed == "auctions" else 2, bad))
        )
        body = self.body(feed, 2, bad)
        malformed = [
            None,
            "",
            "<html>",
            body[:-9],
            body + " x",
            body + "}",
            f"[{body}]",
            body.replace('"', "'"),
            "{}",
        ]
        extra_page = (
            self.randint(0, 5),
            self.choice([200, 200, 401, 404]),
            self.choice([body, body, body, *malformed]),
        )
        return self.choice(
            [
                pages,
                pages,
                [extra_page, *pages],
                [*pages, extra_page],
                [*pages, extra_page],
                pages[1:] or [extra_page],
            ]
        )

    def feed_pages(self) -> list[dict]:
        rows = [
            {
                "feed": "other",
                "batch_id": 1,
                "page": 1,
                "request_date": self.day(),
                "fetched_at": NEW_YEAR,
            }
        ]
        for feed in ("listings", "vin_stats", "auctions"):
            for batch_id in self.sample(range(100), 40):
                dealer = (
                    None
                    if feed == "auctions"
                    else self.choice([*DEALERS, "0000999", None])
                )
                request = {
                    "feed": feed,
                    "batch_id": batch_id,
                    "dealer_id": dealer,
                    "request_date": self.day(-1, 4),
                }
                for page, status, body in self.request(feed):
                    fetched_at = NEW_YEAR + timedelta(
                        minutes=self.randrange(80) * 5,
                        microseconds=self.choice([0, -1]),
                    )
                    rows.append(
                        request
                        | {
                            "page": page,
                            "status": status,
                            "body": body,
                            "fetched_at": fetched_at,
                        }
                    )
        return [row | {"page_id": page_id} for page_id, row in enumerate(rows)]

    def dropped_files(self) -> list[dict]:
        names = [
            "_hidden.csv",
            ".dot",
            "a b+c%20.txt",
            "sub/dir:x[1]*.csv",
            "café~1.csv",
            "list.gz",
        ]
        files = []
        for name in names + [f"stock_{i}.csv" for i in range(40)]:
            delimiter = self.choice(",;|\t^]\\§")
            header = self.choices(
                [
                    "VIN",
                    "vin",
                    "Make",
                    "model",
                    "Price",
                    "",
                    "a.b",
                    "file_name",
                    '"x\ny"',
                    "É",
                ],
                k=4,
            )
            fragments = [delimiter] * 5 + FILE_FRAGMENTS
            text = (
                delimiter.join(header)
                + "\n"
                + "".join(self.choices(fragments, k=self.randrange(60)))
            )
            content = self.choice(
                [text] * 6 + ["", "\n\r\n", '""', "vin\nV1\n"]
            ).encode("iso-8859-1")
            modified_at = NEW_YEAR + timedelta(
                days=self.randrange(20), microseconds=self.randrange(2)
            )
            files.append(
                {
                    "file_name": name,
                    "modified_at": modified_at,
                    "field_delimiter": delimiter,
                    "content": content,
                }
            )
        return files

    def vehicles(self) -> list[dict]:
        vin_variants = [
            *VINS[:5],
            *VINS[9:12],
            VINS[0].lower(),
            f" {VINS[9]}",
            VINS[15].lower(),
            "0" * 17,
        ]
        return [
            {
                "vin": vin,
                "model_id": model_id,
                "make_id": self.choice([1, 2]),
                "model_year": self.choice([2018, 2019, 2019, 2020, 2020, None]),
                **{
                    name: self.choice([None, None, "", 'V6 "é"'])
                    for name in ("engine_description", "transmission")
                },
                "frame_damage": self.choice([None, None, self.day()]),
                "prior_paint": self.choice([None, True, False]),
                "date_created": NEW_YEAR
                - timedelta(days=self.randrange(9), microseconds=1),
                "date_updated": NEW_YEAR,
            }
            for vin, model_id in zip(
                vin_variants,
                [10, 11, 10, 12, 14, 10, 11, 15, 13, 12, 10, 10],
                strict=True,
            )
        ]

    def view(self, view_id: int) -> dict:
        occurred_at = NEW_YEAR + timedelta(
            days=self.randint(-12, 9), hours=self.choice([0, 0, 0, 10])
        )
        return {
            "id": view_id,
            "vdp": self.choice([None, -2, 0, 4, 5, 12]),
            "srp": self.choice([None, -1, 7, 10, 11, 12, 12, 55, 60, 61, 2**31 - 1]),
            "source": self.choice(["listings"] * 5 + ["vin_stats"] * 5 + ["other"]),
            "vin": self.vin(VINS[:7]),
            "date_occurred": self.choice([occurred_at] * 20 + [None]),
            "date_created": NEW_YEAR,
        }

    def auction(self) -> dict:
        start = NEW_YEAR + timedelta(hours=self.randrange(12) * 10)
        end = start + timedelta(
            hours=self.randint(-1, 4) * 10, microseconds=self.choice([0, 0, -1])
        )
        return {
            "vin": self.vin(),
            "auction_id": self.choice([None, "", "L1"]),
            "buy_now_price": self.choice(
                [
                    None,
                    Decimal(0),
                    Decimal(-1),
                    *[Decimal(self.randrange(1, 9999)) / 4] * 6,
                ]
            ),
            "start_date": self.choice([start] * 4 + [None, datetime(2020, 1, 1)]),
            "end_date": self.choice([end] * 4 + [None, datetime(2020, 1, 1)]),
            "images": self.choice([None, [], [None, "u2"]]),
            "location": self.choice([None, "", "North", "north"]),
            "sale_channel": self.choice([None, "", "Lane"]),
            "sale_date": self.choice(
                [self.day(-100, 10), self.day(-20, 0), self.day(-3, 0), None]
            ),
            "created_at": NEW_YEAR,
        }

    def reading(self) -> dict:
        date_taken = self.choice([None, self.day(-120, 0), self.day(-3, 3)])
        return {
            "vin": self.vin() or "TBD",
            "reading": self.randint(-1, 60) * 1000,
            "date_taken": date_taken,
        }

    def tables(self) -> dict[str, list[dict]]:
        makes = {1: "FORD", 2: " Kia ", 3: "ford"}
        models = {
            10: (3, "GT"),
            11: (1, " gt"),
            12: (2, "Rio"),
            13: (2, "GT"),
            14: (4, "GT"),
        }
        feed_dealers = [
            (feed, dealer)
            for feed in ("listings", "vin_stats", "other")
            for dealer in [*DEALERS[1:], "0000999"]
        ]
        return {
            "dealers": [
                {
                    "dealer_seq": 100 - 3 * i,
                    "feed": feed,
                    "dealer_id": dealer,
                    "dealer_name": f"Motors {i}",
                }
                for i, (feed, dealer) in enumerate(feed_dealers + feed_dealers[::3])
            ],
            "feed_pages": self.feed_pages(),
            "staged_listings": self.with_followers(
                self.staged(70, 14, self.staged_listing)
            ),
            "staged_vin_stats": self.staged(70, 10, self.staged_stats),
            "staged_auctions": self.staged(12, 50, lambda day, bad: self.report(bad)),
            "dropped_files": self.dropped_files(),
            "car_make": [
                {"id_car_make": make_id, "name": name}
                for make_id, name in makes.items()
            ],
            "car_model": [
                {"id_car_model": model_id, "id_car_make": make_id, "name": name}
                for model_id, (make_id, name) in models.items()
            ],
            "vehicles": self.vehicles(),
            "vehicle_views": [
                self.view(view_id) for view_id in self.sample(range(10_000), 900)
            ],
            "odometer": [self.reading() for _ in range(120)],
            "auctions": [self.auction() for _ in range(400)],
        }
