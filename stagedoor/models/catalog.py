"""The ``Model`` definition and the catalog of built-in models."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stagedoor.models import events, profiles


@dataclass(frozen=True)
class Model:
    """A named table built from a mapping of feed names to typed feeds. ``reads`` lists the required feeds."""

    name: str
    build: Callable[[Mapping[str, DataFrame]], DataFrame]
    reads: tuple[str, ...] = ()

    @property
    def outputs(self) -> tuple[str, ...]:
        return (self.name,)


def _make_builtin_model(
    builder: Callable[..., DataFrame], *feed_names: str, **options: bool
) -> Model:
    return Model(
        builder.__name__,
        lambda feeds: builder(*(feeds[name] for name in feed_names), **options),
        feed_names,
    )


EVENT_MODELS = (
    _make_builtin_model(events.attend_events, "attendance", "shows", "metadata"),
    _make_builtin_model(events.heard_song_events, "attendance", "shows", "metadata"),
    _make_builtin_model(events.review_events, "reviews", "shows", "metadata"),
)
PROFILE_MODELS = (
    _make_builtin_model(
        profiles.performance_profiles, "metadata", "shows", "performances", "notes"
    ),
    _make_builtin_model(profiles.show_profiles, "shows", "metadata", "notes"),
    _make_builtin_model(profiles.song_profiles, "songs"),
    _make_builtin_model(profiles.user_profiles, "users"),
)
# These produce the same profile per id, but avoid join fan-out from duplicate and revised records.
LEAN_PROFILE_MODELS = (
    _make_builtin_model(
        profiles.performance_profiles,
        "metadata",
        "shows",
        "performances",
        "notes",
        lean=True,
    ),
    _make_builtin_model(
        profiles.show_profiles, "shows", "metadata", "notes", lean=True
    ),
    *PROFILE_MODELS[2:],
)
STANDARD_MODELS = EVENT_MODELS + PROFILE_MODELS
OPTIONAL_MODELS = (_make_builtin_model(profiles.venue_profiles, "venues"),)
