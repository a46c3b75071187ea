"""Definitions of the nine feeds: their schemas and how each is requested.

The setlist source provides eight flat feeds with all values as strings. The recordings source provides
``metadata``, one nested, typed document per date. No feed enforces its primary key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from stagedoor.functions.values import read_date, read_number, read_time


@dataclass(frozen=True)
class Feed:
    """Schema and request configuration for a feed.

    fields: field names mapped to their source data types.
    key: the fields expected to uniquely identify a record.
    readers: parsers for string fields that hold dates, timestamps or numbers.
    dated_by: for a bulk feed, the field that a cutoff applies to, if any.
    requested_by: for a per-show feed, the ``shows`` field used as the request key.
    enveloped: whether a response wraps its records in a ``data`` array rather than being a single record.
    """

    name: str
    fields: Mapping[str, str]
    key: tuple[str, ...]
    readers: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    dated_by: str | None = None
    requested_by: str | None = None
    enveloped: bool = True

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.fields.items()
        )

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse the feed's date, timestamp and numeric columns. Invalid values become null."""
        return raw_df.withColumns(
            {name: parse(name) for name, parse in self.readers.items()}
        )


def _string_fields(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "string")


# Field names and order below match the payloads of the two sources.
_SETLIST_FIELDS = _string_fields(
    """showid showdate permalink showyear uniqueid meta reviews exclude setlistnotes soundcheck songid position
    transition footnote set isjam isreprise isjamchart jamchart_description tracktime gap tourid tourname tourwhen
    song nickname slug is_original venueid venue city state country trans_mark artistid artist_slug artist_name"""
)
_SETLIST_PARSERS = {
    "showdate": read_date,
    "position": read_number,
    "reviews": read_number,
    "gap": read_number,
}

_COVER_ART_TYPE = "struct<large string, medium string, small string>"
_VENUE_TYPE = """struct<slug string, name string, other_names array<string>, latitude double, longitude double,
    city string, state string, country string, location string, shows_count bigint, updated_at timestamp>"""
_TAG_TYPE = """struct<name string, description string, color string, priority bigint, notes string,
    starts_at_second bigint, ends_at_second bigint, transcript string>"""
_SONG_TYPE = """struct<slug string, title string, alias string, original boolean, artist string, tracks_count bigint,
    updated_at timestamp, previous_performance_gap bigint, previous_performance_slug string,
    next_performance_gap bigint, next_performance_slug string>"""
_TRACK_TYPE = f"""struct<id bigint, slug string, title string, position bigint, duration bigint,
    jam_starts_at_second bigint, set_name string, likes_count bigint, mp3_url string, waveform_image_url string,
    tags array<{_TAG_TYPE}>, updated_at timestamp, show_date date, show_cover_art_urls {_COVER_ART_TYPE},
    show_album_cover_url string, venue_slug string, venue_name string, venue_location string,
    songs array<{_SONG_TYPE}>, liked_by_user boolean>"""

USERS = Feed(
    "users",
    _string_fields("uid username date_joined"),
    key=("uid",),
    readers={"date_joined": read_time},
    dated_by="date_joined",
)
SHOWS = Feed(
    "shows",
    _string_fields(
        """showid showyear showmonth showday showdate permalink exclude_from_stats venueid setlist_notes venue
        city state country artistid artist_name tourid tour_name created_at updated_at"""
    ),
    key=("showid",),
    readers={"showdate": read_date, "created_at": read_time, "updated_at": read_time},
    dated_by="showdate",
)
VENUES = Feed(
    "venues",
    _string_fields("venueid venuename city state country venuenotes alias short_name"),
    key=("venueid",),
)
SONGS = Feed(
    "songs",
    _string_fields(
        "songid song slug abbr artist debut last_played times_played last_permalink debut_permalink gap"
    ),
    key=("songid",),
    readers={
        "debut": read_date,
        "last_played": read_date,
        "times_played": read_number,
        "gap": read_number,
    },
)
NOTES = Feed(
    "notes",
    _SETLIST_FIELDS,
    key=("uniqueid",),
    readers=_SETLIST_PARSERS,
    dated_by="showdate",
)
PERFORMANCES = Feed(
    "performances",
    _SETLIST_FIELDS,
    key=("uniqueid",),
    readers=_SETLIST_PARSERS,
    requested_by="showdate",
)
REVIEWS = Feed(
    "reviews",
    _string_fields(
        """reviewid uid username review_text posted_at score showid showdate showyear permalink artistid
        artist_name venue city state country"""
    ),
    key=("reviewid",),
    readers={"posted_at": read_time, "score": read_number, "showdate": read_date},
    requested_by="showid",
)
ATTENDANCE = Feed(
    "attendance",
    _string_fields("uid username showid showdate tour_name venue venueid"),
    key=("uid", "showid"),
    readers={"showdate": read_date},
    requested_by="showid",
)
METADATA = Feed(
    "metadata",
    {
        "id": "bigint",
        "date": "date",
        "cover_art_urls": _COVER_ART_TYPE,
        "album_cover_url": "string",
        "album_zip_url": "string",
        "duration": "bigint",
        "incomplete": "boolean",
        "admin_notes": "string",
        "tour_name": "string",
        "venue_name": "string",
        "venue": _VENUE_TYPE,
        "taper_notes": "string",
        "likes_count": "bigint",
        "updated_at": "timestamp",
        "tags": f"array<{_TAG_TYPE}>",
        "tracks": f"array<{_TRACK_TYPE}>",
        "liked_by_user": "boolean",
        "previous_show_date": "date",
        "next_show_date": "date",
    },
    key=("date",),
    requested_by="showdate",
    enveloped=False,
)

FEEDS = {
    feed.name: feed
    for feed in (
        USERS,
        SHOWS,
        VENUES,
        SONGS,
        NOTES,
        PERFORMANCES,
        METADATA,
        REVIEWS,
        ATTENDANCE,
    )
}
BULK_FEEDS = tuple(feed for feed in FEEDS.values() if not feed.requested_by)
PER_SHOW_FEEDS = tuple(feed for feed in FEEDS.values() if feed.requested_by)
