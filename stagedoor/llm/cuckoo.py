"""Per-task deduplication index: a cuckoo filter (Fan et al., CoNEXT 2014) in front of a hash table of texts."""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

SLOTS_PER_BUCKET = 4
_INITIAL_BUCKETS = 64
_MAX_KICKS = 200
# The first eight bytes of a digest select its filter bucket, and the next two are its fingerprint.
_BUCKET_FINGERPRINT_FORMAT = "<QH"
# MurmurHash2 multiplier, used to spread fingerprints across buckets.
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Approximate membership filter for digests, with no false negatives and about 1 false positive in 8,000."""

    def __init__(self, serialized: bytes) -> None:
        self._slots = array("H", serialized)
        self.buckets = len(self._slots) // SLOTS_PER_BUCKET

    @classmethod
    def empty(cls, num_buckets: int = _INITIAL_BUCKETS) -> CuckooFilter:
        """Create an empty filter. ``num_buckets`` must be a power of two."""
        return cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        bucket, fingerprint = self._place(digest)
        return self._slot_with(fingerprint, bucket, fingerprint) is not None

    def insert(self, digest: bytes) -> bool:
        """Add a digest. Return False on overflow, in which case a fingerprint is lost and the filter must be rebuilt."""
        bucket, fingerprint = self._place(digest)
        for kick in range(_MAX_KICKS):
            if (free_slot := self._slot_with(0, bucket, fingerprint)) is not None:
                self._slots[free_slot] = fingerprint
                return True
            victim_slot = (
                bucket * SLOTS_PER_BUCKET + (fingerprint + kick) % SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[victim_slot] = (
                self._slots[victim_slot],
                fingerprint,
            )
            bucket = self._other(bucket, fingerprint)
        return False

    def delete(self, digest: bytes) -> None:
        """Remove a previously inserted digest. Deleting any other digest may remove a colliding fingerprint."""
        bucket, fingerprint = self._place(digest)
        self._slots[self._slot_with(fingerprint, bucket, fingerprint)] = 0

    def _place(self, digest: bytes) -> tuple[int, int]:
        bucket, fingerprint = struct.unpack_from(_BUCKET_FINGERPRINT_FORMAT, digest)
        return bucket % self.buckets, fingerprint or 1

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * _HASH_MULTIPLIER) % self.buckets

    def _slot_with(self, value: int, bucket: int, fingerprint: int) -> int | None:
        """Return a slot containing ``value`` in either of the fingerprint's two buckets, or None."""
        for start in (
            bucket * SLOTS_PER_BUCKET,
            self._other(bucket, fingerprint) * SLOTS_PER_BUCKET,
        ):
            if value in self._slots[start : start + SLOTS_PER_BUCKET]:
                return self._slots.index(value, start)
        return None


@dataclass(eq=False)
class TextEntry:
    """A text, its occurrence count (``copies``), and the id and tie-breaking serial number of the row to keep.

    A stored entry is loaded without its ``content`` unless a filter hit requires it.
    """

    digest: bytes
    content: bytes | None
    keep_id: int | None
    keep_serial: int
    copies: int

    def absorb(self, other: TextEntry) -> None:
        canonical = min(
            self,
            other,
            key=lambda entry: (
                entry.keep_id is None,
                entry.keep_id or 0,
                entry.keep_serial,
            ),
        )
        self.keep_id, self.keep_serial, self.copies = (
            canonical.keep_id,
            canonical.keep_serial,
            self.copies + other.copies,
        )


class TextEntrySet:
    """A set of text entries. Lookups check the digest against the filter first, then match on content alone."""

    def __init__(self, serialized_filter: bytes | None = None) -> None:
        self.filter = (
            CuckooFilter(serialized_filter)
            if serialized_filter
            else CuckooFilter.empty()
        )
        self._buckets: dict[bytes, list[TextEntry]] = {}

    def __iter__(self) -> Iterator[TextEntry]:
        return chain.from_iterable(self._buckets.values())

    def restore(self, entry: TextEntry) -> None:
        """Restore an entry whose digest is already in the saved filter."""
        self._bucket(entry).append(entry)

    def find(self, entry: TextEntry) -> TextEntry | None:
        if entry.digest not in self.filter:
            return None
        return next(
            (
                existing
                for existing in self._bucket(entry)
                if existing.content == entry.content
            ),
            None,
        )

    def insert(self, entry: TextEntry) -> TextEntry:
        """Add an entry or merge it into an existing duplicate, and return the canonical entry."""
        if existing := self.find(entry):
            existing.absorb(entry)
            return existing
        digest_exists = self._holds_digest_of(entry)
        self.restore(entry)
        if not digest_exists and not self.filter.insert(entry.digest):
            self._grow()
        return entry

    def delete(self, entry: TextEntry) -> None:
        """Remove an entry, including all its copies. Do nothing if it is not in the set."""
        if existing := self.find(entry):
            self._bucket(existing).remove(existing)
            if not self._holds_digest_of(existing):
                self.filter.delete(existing.digest)

    def _bucket(self, entry: TextEntry) -> list[TextEntry]:
        return self._buckets.setdefault(entry.digest[-2:], [])

    def _holds_digest_of(self, entry: TextEntry) -> bool:
        return any(existing.digest == entry.digest for existing in self._bucket(entry))

    def _grow(self) -> None:
        """Double the filter size. Fingerprints are too short to rehash, so rebuild from the stored digests."""
        self.filter = CuckooFilter.empty(2 * self.filter.buckets)
        if not all(
            map(self.filter.insert, dict.fromkeys(entry.digest for entry in self))
        ):
            self._grow()
