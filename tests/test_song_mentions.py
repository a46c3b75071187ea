"""Tests for song title matching in reviews against a brute-force reference. Titles and reviews are synthetic."""

from __future__ import annotations

import random

from stagedoor.analytics.mentions import find_song_mentions
from tests.support import feed, to_sorted_rows

TITLES = [
    "Tide",
    "TIDE",
    "Low Tide",
    "Tide Low",
    "La La",
    "(Tide)",
    "Tide!",
    "É",
    "?",
    " Low",
    "7",
    "Low  Tide",
    "",
]


def reference_mentions(text):
    def lowercase_ascii(value):
        return value.encode().lower().decode()

    def has_word_boundaries(start, end):
        return not any(
            char.isalpha() or char.isdecimal()
            for char in text[max(start - 1, 0) : start] + text[end:][:1]
        )

    spans = [
        (offset, offset + len(title), str(song_id))
        for song_id, title in enumerate(TITLES)
        for offset in range(len(text))
        if title
        and lowercase_ascii(text).startswith(lowercase_ascii(title), offset)
        and has_word_boundaries(offset, offset + len(title))
    ]
    positions_by_song = {}
    for start, end, song_id in spans:
        if not any(
            other_start <= start
            and end <= other_end
            and other_end - other_start > end - start
            for other_start, other_end, _ in spans
        ):
            positions_by_song.setdefault(song_id, []).append(start + 1)
    return [
        (song_id, len(positions), min(positions))
        for song_id, positions in positions_by_song.items()
    ]


def test_titles_match_on_word_boundaries_and_not_inside_longer_titles(spark):
    rng = random.Random(0)
    tokens = ["tide", "Tide", "low", "la", " ", " ", " ", *"()!?Éé7_²\n\U0001f3b8"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 25))) for _ in range(400)] + [
        "la la la",
        "low tide low",
    ]
    reviews = [
        {"reviewid": str(review_id), "showid": "s", "review_text": text}
        for review_id, text in enumerate(texts)
    ]
    latest_reviews = [
        review | {"posted_at": "2020-01-01 00:00:00"} for review in reviews
    ]
    songs = [
        {"songid": str(song_id), "song": title}
        for song_id, title in enumerate([*TITLES, None])
    ]
    mentions_df = find_song_mentions(
        feed(
            spark,
            "reviews",
            *latest_reviews,
            *latest_reviews[:9],
            reviews[0] | {"review_text": "tide"},
            {"reviewid": "null"},
        ),
        feed(spark, "songs", *songs, *songs),
        feed(
            spark,
            "performances",
            *[{"showid": "s", "songid": "0"}] * 2,
            {"showid": "other", "songid": "1"},
        ),
    )
    expected = [
        (str(review_id), *mention, mention[0] == "0")
        for review_id, text in enumerate(texts)
        for mention in reference_mentions(text)
    ]
    assert to_sorted_rows(
        mentions_df, "review_id", "song_id", "mentions", "first_at", "played"
    ) == sorted(expected)
