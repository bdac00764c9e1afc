"""Per-device state of the zone-entry stream: the fixes whose order can still change."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

#: The state of one device. Times are microseconds; ``zones`` holds the parcels around each fix.
STATE = "received bigint, fixes array<struct<observed: bigint, obs_id: bigint, zones: array<string>>>"
#: Entries that a batch adds (+1) or takes back (-1).
CHANGES = "device_id bigint, wdpa_pid string, obs_id bigint, observed bigint, change int"

Fixes = dict[tuple[int, int], frozenset[str]]


def entries(fixes: Fixes) -> set[tuple[str, int, int]]:
    """``(parcel, obs_id, observed)`` of each fix inside a parcel that the fix before it was not in."""
    ordered = sorted(fixes)
    return {(zone, at[1], at[0]) for before, at in zip(ordered, ordered[1:]) for zone in fixes[at] - fixes[before]}


def open_fixes(fixes: Fixes, since: int) -> Fixes:
    """Fixes from ``since`` on, and the last one before, which later arrivals can still follow."""
    closed = [at for at in fixes if at[0] < since]
    first = max(closed, default=None)
    return {at: zones for at, zones in fixes.items() if first is None or at >= first}


def track_device(lateness: int):
    """Stateful step for one device; no fix is received more than ``lateness`` microseconds after it was observed.

    A late fix between two known ones can add an entry and take another back, so changes are emitted instead of
    entries. Fixes that no later arrival can precede are forgotten, which bounds the state by the fixes of the
    allowed lateness.
    """
    def run(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        received, stored = state.get if state.exists else (0, [])
        known: Fixes = {(f[0], f[1]): frozenset(f[2]) for f in stored}
        fixes = dict(known)
        for batch in batches:
            for observed, obs_id, zones in zip(batch["observed"], batch["obs_id"], batch["zones"]):
                fixes[int(observed), int(obs_id)] = frozenset(zones)
            received = max(received, int(batch["received"].max()))
        before, now = entries(known), entries(fixes)
        left = open_fixes(fixes, received - lateness)
        state.update((received, [(*at, sorted(zones)) for at, zones in sorted(left.items())]))
        rows = [(key[0], *e, 1) for e in sorted(now - before)] + [(key[0], *e, -1) for e in sorted(before - now)]
        yield pd.DataFrame(rows, columns=["device_id", "wdpa_pid", "obs_id", "observed", "change"])
    return run
