"""Mapping from models to record types. A model without a route is not delivered."""

from __future__ import annotations

from dataclasses import dataclass

from stagedoor.models.event_names import ATTENDED, HEARD, REVIEWED

# Listed in delivery order, so that high-volume events do not delay profiles after a refresh.
USER, GROUP, EVENT = RECORD_TYPES = ("user", "group", "event")
ANNOTATION = "annotation"
# Record type for deleting a single profile.
DELETION = "deletion"


@dataclass(frozen=True)
class Route:
    """Delivery route for a model.

    ``group_key`` is the event property that references a group; ``event`` is an event model's event name.
    """

    record_type: str
    group_key: str | None = None
    event: str | None = None

    @property
    def kind(self) -> str:
        """The profile kind: 'user' for user profiles, or the group key for group profiles."""
        return self.group_key or self.record_type


ROUTES = {
    "attend_events": Route(EVENT, event=ATTENDED),
    "heard_song_events": Route(EVENT, event=HEARD),
    "review_events": Route(EVENT, event=REVIEWED),
    "user_profiles": Route(USER),
    "performance_profiles": Route(GROUP, "performance_id"),
    "show_profiles": Route(GROUP, "show_id"),
    "song_profiles": Route(GROUP, "song_id"),
}
