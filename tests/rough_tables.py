"""Generate small tables dense with edge cases: nulls, duplicates, key conflicts, unparseable values and malformed text.

All names, reviews and malformed API responses here are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta

from stagedoor.sources.feeds import REVIEWS

# Era boundaries, the earliest deliverable date, both cutoffs, a DST transition and a year boundary.
SPECIAL_DATES = """1970-01-01 1980-01-01 1999-12-31 2000-01-01 2000-10-07 2004-08-15 2012-09-15 2012-09-16
    2020-02-23 2021-03-14 2024-12-20 2024-12-26 2024-12-28 2024-12-31 2025-03-01""".split()
VALID_DATES = sorted(
    [
        *SPECIAL_DATES,
        *(
            f"{year}-07-0{day}"
            for year in (1995, 2009, 2013, 2018, 2022)
            for day in (3, 4)
        ),
    ]
)
INVALID_DATES = [
    None,
    "",
    "0000-00-00",
    "2003-02-30",
    " 2012-09-15",
    "2012-09-15\n",
    "2012",
    "2012-09-15 00:00:00",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "0000-00-00 00:00:00",
    "2021-03-14",
    "2021-03-14T02:30:00",
    "2021-03-14 24:00:00",
]
INVALID_NUMBERS = [None, "", "n/a", " 7", "+7", "7.0", "9223372036854775808"]
# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "Ann",
    "ann",
    'say "hi", \\n',
    "e\u0301",
    "\u00e9",
    "\uff5e",
    "\U0001f600",
]
FAN_IDS = [*map(str, range(1, 25)), " ", "\uff5e", "\U0001f600"]
SLUGS = [
    "blue-door",
    "Blue-Door",
    "blue-dor",
    "caf\u00e9",
    "cafe",
    "tide",
    "tides",
    "long-way-home",
    "moth",
    "",
    None,
]
TRANSITION_MARKS = [", ", " > ", " -> ", "", None, "\t>", ">>"]
JSON_VALUES = [1, 1.5, "1", None, [], {}, True]
SHOWS = [
    *((f"s{index}", day) for index, day in enumerate(VALID_DATES)),
    ("late", "2012-09-15"),
    ("1", "2024-12-28"),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    return _TableGenerator(seed).tables()


class _TableGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        performances = [
            self.slot(*show, position)
            for show in SHOWS
            for position in range(1, self.randrange(8))
        ]
        feeds = {
            "users": [self.user() for _ in range(40)],
            "shows": [self.show(*show) for show in SHOWS + self.sample(SHOWS, 4)],
            "venues": [self.venue() for _ in range(30)],
            "songs": [self.song() for _ in range(12)],
            "performances": performances,
            "notes": [
                row | {"jamchart_description": self.text()}
                for row in self.choices(performances, k=50)
            ],
            "metadata": [
                self.recording(day)
                for day in [
                    *self.sample(VALID_DATES, 20),
                    *SPECIAL_DATES[3:10],
                    "2001-01-01",
                ]
            ],
            "reviews": [self.review() for _ in range(70)],
            "attendance": self.attendance(),
            "annotations": [self.annotation() for _ in range(15)],
        }
        feeds_with_duplicates = {
            name: rows + self.sample(rows, len(rows) // 8)
            for name, rows in feeds.items()
        }
        return feeds_with_duplicates | {
            "api_responses": self.responses(feeds),
            "landing_lines": self.landing_lines(),
        }

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def text(self) -> str | None:
        return self.choice(EDGE_CASE_STRINGS)

    def fan(self) -> str | None:
        return self.mostly(self.choice(FAN_IDS), [None, "", "unknown"])

    def day(self, default: str | None = None) -> str | None:
        default = default or self.choice(VALID_DATES)
        return self.mostly(
            self.mostly(
                default, [default.replace("-0", "-"), self.choice(VALID_DATES)]
            ),
            INVALID_DATES,
            0.08,
        )

    def time(self) -> str | None:
        day = date.fromisoformat(self.choice(VALID_DATES)) + timedelta(
            self.choice([0, 0, 6, 7])
        )
        return self.mostly(
            f"{day} {self.choice(['00:00:00', '00:00:01', '02:30:00', '23:59:59'])}",
            INVALID_TIMESTAMPS,
        )

    def number(self) -> str | None:
        return self.mostly(
            self.choice(["-2", "0", "007", "9", "10"]), INVALID_NUMBERS, 0.25
        )

    def place(self) -> dict:
        return {name: self.text() for name in ("venue", "city", "state", "country")}

    def venue_id(self) -> str | None:
        return self.mostly(str(self.randrange(14)), [None, "", "99"])

    def user(self) -> dict:
        return {
            "uid": self.fan() or "",
            "username": self.text(),
            "date_joined": self.time(),
        }

    def show(self, showid: str, day: str) -> dict:
        tour = {"tourid": self.choice(["1", "2", "", None]), "tour_name": self.text()}
        return {
            "showid": showid,
            "showdate": self.day(day),
            "venueid": self.venue_id(),
            **tour,
            **self.place(),
        }

    def venue(self) -> dict:
        return {
            "venueid": str(self.randrange(24)),
            "venuename": self.text(),
            "alias": self.venue_id(),
            **self.place(),
        }

    def song(self) -> dict:
        history = {
            "debut": self.day(),
            "last_played": self.day(),
            "times_played": self.number(),
        }
        return {
            "songid": self.choice(["", *"12345678"]),
            "song": self.text(),
            "artist": self.text(),
            **history,
        }

    def slot(self, showid: str, day: str, position: int) -> dict:
        return {
            "showid": self.mostly(showid, ["unknown"], 0.03),
            "showdate": self.day(day) or "",
            "uniqueid": self.mostly(f"{showid}-{position}", ["shared", "other", ""]),
            "set": self.mostly("1", ["e", None]),
            "position": self.mostly(str(position), ["1", "02", "10", "", None]),
            "songid": self.mostly(self.choice("123456789"), ["", None, "10"]),
            "slug": self.choice(SLUGS),
            "trans_mark": self.choice(TRANSITION_MARKS),
            **{name: self.number() for name in ("gap", "reviews")},
            **{
                name: self.text()
                for name in (
                    "song",
                    "tourname",
                    "setlistnotes",
                    "soundcheck",
                    "footnote",
                )
            },
        }

    def some(self, field: str, values: list) -> list[dict] | None:
        return self.mostly(
            [{field: self.choice(values)} for _ in range(self.randrange(3))], [None]
        )

    def track(self, position: int) -> dict:
        return {
            "position": self.mostly(position, [None, 1, 10], 0.3),
            "set_name": self.mostly("Set 1", [None, "Encore"]),
            "slug": self.mostly(SLUGS[position], SLUGS, 0.5),
            "title": self.text(),
            "mp3_url": self.text(),
            "duration": self.choice([None, 8_700, 90_000, 300_300]),
            "likes_count": self.choice([None, 3]),
            "updated_at": self.choice([None, datetime(2021, 3, 14, 7, 30, tzinfo=UTC)]),
            "tags": self.some("name", ["Jam", "jam", "", None]),
            "songs": self.some("slug", SLUGS),
        }

    def recording(self, day: str) -> dict:
        coordinates = {
            "latitude": self.choice([None, 0.0, 44.5, -33.25, 91.0]),
            "longitude": self.choice([0.0, -71.2, 151.0]),
        }
        return {
            "id": self.randrange(100),
            "date": date.fromisoformat(day),
            "duration": self.choice([None, 8_700, 9_000_300]),
            "venue": self.mostly(coordinates, [None]),
            "tour_name": self.text(),
            "album_cover_url": self.text(),
            "likes_count": self.choice([None, 5]),
            "tracks": self.mostly(
                [self.track(position) for position in self.sample(range(7), 5)],
                [None, []],
            ),
        }

    def claim(self, fan_id: str | None, show: tuple[str, str]) -> dict:
        return {
            "uid": fan_id,
            "username": self.mostly(f"fan {fan_id}", EDGE_CASE_STRINGS, 0.3),
            "venueid": self.mostly("3", [self.venue_id()], 0.5),
            "showid": show[0],
            "showdate": self.day(show[1]),
        }

    def attendance(self) -> list[dict]:
        shows = [*SHOWS, ("unknown", "2012-09-15"), ("", "2012-09-16")]
        rows = [self.claim(self.fan(), self.choice(shows)) for _ in range(200)]
        # Add a chain of fans with overlapping (some identical) attendance, then skewed keys with varied and duplicate rows.
        for fan_index, start in enumerate([0, 0, 0, 1, 2, 3, 3, 12, 12]):
            rows += [
                self.claim(f"regular {fan_index}", show)
                for show in SHOWS[start : start + 10]
            ]
        rows += [self.claim(None, ("late", "2012-09-15")) for _ in range(25)]
        return (
            rows
            + [
                {
                    "uid": "1",
                    "showid": f"s{VALID_DATES.index('2000-01-01')}",
                    "showdate": "2000-01-01",
                }
            ]
            * 20
        )

    def review(self) -> dict:
        return {
            "review_text": self.mostly(
                self.text(), ["two\r\nlines", " C:\\tapes\\ ", "\u2028"], 0.4
            ),
            "state": self.text(),
            "reviewid": self.mostly(str(self.randrange(45)), [""], 0.03),
            "posted_at": self.time(),
            "score": self.number(),
            **self.claim(
                self.mostly(self.fan(), ["1"], 0.3),
                self.choice([*SHOWS[10:], ("unknown", VALID_DATES[5])]),
            ),
        }

    def annotation(self) -> dict:
        return {
            "message": self.choice("abc"),
            "context": self.text(),
            "date": self.day(),
        }

    def broken(self, text: str) -> str:
        malformed = [
            text[: len(text) // 2],
            f"{text} x",
            text + text,
            f"[{text}]",
            "null",
            "[]",
            "",
            "  ",
            "Bad gateway",
        ]
        return self.mostly(self.mostly(text, [f" {text}\r"]), malformed, 0.2)

    def body(self, feed_name: str, existing_rows: list[dict]) -> str | None:
        if feed_name == "metadata":
            return json.dumps(
                self.choice(existing_rows),
                default=lambda ts: ts.isoformat().replace("+00:00", "-05:00"),
            )
        factories = {
            "users": self.user,
            "reviews": self.review,
            "attendance": lambda: self.claim(self.choice([7, "8"]), SHOWS[2]),
        }
        records = self.choices(existing_rows, k=3) + (
            [factories[feed_name]()] * 2 if feed_name in factories else []
        )
        records.insert(1, self.mostly({"extra": [1]}, [None, 5, "{}", []], 0.5))
        return json.dumps(
            self.mostly(
                {"data": records},
                [{}, {"data": None}, {"data": []}, {"data": {"uid": "1"}}],
            )
        )

    def responses(self, feeds: dict[str, list[dict]]) -> list[dict]:
        feed_names = [name for name in feeds if name != "annotations"] + [
            "users",
            "users",
            "reviews",
            "attendance",
            "shows",
        ]
        responses = []
        for response_id, name in enumerate(self.choices(feed_names, k=200)):
            showid, day = self.choice(SHOWS)
            request_keys = {
                "attendance": showid,
                "reviews": showid,
                "performances": day,
                "metadata": day,
            }
            responses.append(
                {
                    "response_id": response_id,
                    "feed": self.mostly(name, ["tickets"], 0.02),
                    "request_key": self.mostly(request_keys.get(name), [None], 0.05),
                    "fetched_at": datetime(2025, 3, 9, 2)
                    + timedelta(seconds=150 * self.randrange(12)),
                    "status": self.mostly(200, [404, 429, 500, None]),
                    "body": self.mostly(
                        self.broken(self.body(name, feeds[name])), [None], 0.05
                    ),
                }
            )
        return responses

    def csv_file(self, header: list[str], make_record) -> list[str]:
        def to_csv_line(values: list) -> str:
            buffer = io.StringIO()
            csv.writer(buffer).writerow(values)
            return buffer.getvalue().removesuffix("\r\n")

        rows = [[make_record().get(name) for name in header] for _ in range(12)]
        ragged_lines = (
            to_csv_line(self.mostly(row, [row[:2], [*row, "x", "y"]])) for row in rows
        )
        return [
            to_csv_line(header),
            *(self.mostly(text, ["", "  "]) for text in ragged_lines),
        ]

    def json_file(self, n_lines: int, make_record) -> list[str]:
        return [self.broken(json.dumps(make_record())) for _ in range(n_lines)]

    def landing_lines(self) -> list[dict]:
        headers = [
            ["uid", "username", "date_joined"],
            ["username", "UID", "uid", "username"],
            ["homepage", "uid"],
        ]
        lines = []
        for run_index, header in enumerate(headers):
            files = {
                "attendance.json": self.json_file(
                    25, lambda: self.claim(self.choice([5, self.fan()]), SHOWS[3])
                ),
                "gate scans:é.json": self.json_file(
                    12, lambda: {"a.b": self.choice(JSON_VALUES)}
                ),
                "notes.json": [""],
                "reviews.csv": self.csv_file(list(REVIEWS.fields), self.review),
                "users.csv": self.csv_file(header, self.user),
                "prices.csv": ["price,paid", "45,true", "1.5,false"],
                "SUMMARY.JSON": ["{}"],
                "run.log": ["started"],
            }
            metadata = {
                "folder": f"run/{run_index}",
                "landed_at": datetime(2025, 1, 2 + run_index),
            }
            for name, file_lines in files.items():
                # Drop the first line of each file in the last folder.
                numbered_lines = list(enumerate(file_lines, start=1))[
                    1 if run_index == 2 else 0 :
                ]
                lines += [
                    {**metadata, "file_name": name, "line_no": line_no, "line": text}
                    for line_no, text in numbered_lines
                ]
        self.shuffle(lines)
        return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]
