"""Plain-Python versions of the parsing rules, used as independent checks of the Spark jobs."""

from __future__ import annotations

import json

LOG_STRINGS = ["artist", "auth", "firstName", "gender", "lastName", "level", "location", "method", "page", "song",
               "userAgent"]
SONG_STRINGS = ["song_id", "title", "artist_id", "artist_name", "artist_location"]
INT32 = (-(2**31), 2**31 - 1)


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v) -> bool:
    return (_is_int(v) or isinstance(v, float)) and not isinstance(v, bool)


def _one_object(text: str):
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def parse_log_line(text: str):
    """None for a blank line, ("bad", None) for quarantine, ("ok", fields) otherwise."""
    if text.strip() == "":
        return None
    obj = _one_object(text)
    if obj is None:
        return ("bad", None)
    out = {}
    for name in LOG_STRINGS:
        v = obj.get(name)
        if v is not None and not isinstance(v, str):
            return ("bad", None)
        out[name] = v
    for name in ["ts", "registration"]:
        v = obj.get(name)
        if v is not None and not _is_int(v):
            return ("bad", None)
        out[name] = v
    for name in ["itemInSession", "status"]:
        v = obj.get(name)
        if v is not None and not (_is_int(v) and INT32[0] <= v <= INT32[1]):
            return ("bad", None)
        out[name] = v
    v = obj.get("length")
    if v is not None and not _is_num(v):
        return ("bad", None)
    out["length"] = None if v is None else float(v)
    v = obj.get("userId")
    if v is not None and not (isinstance(v, str) or _is_int(v)):
        return ("bad", None)
    out["userId"] = None if v is None else str(v)
    v = obj.get("sessionId")
    digits = isinstance(v, str) and v.isascii() and v.isdigit() and int(v) < 2**63
    if v is not None and not (_is_int(v) or digits):
        return ("bad", None)
    out["sessionId"] = None if v is None else int(v)
    return ("ok", out)


def parse_song_body(text: str):
    """("bad", None) or ("ok", fields) for one song file body."""
    obj = _one_object(text)
    if obj is None:
        return ("bad", None)
    out = {}
    for name in SONG_STRINGS:
        v = obj.get(name)
        if v is not None and not isinstance(v, str):
            return ("bad", None)
        out[name] = v
    for name in ["duration", "artist_latitude", "artist_longitude"]:
        v = obj.get(name)
        if v is not None and not _is_num(v):
            return ("bad", None)
        out[name] = None if v is None else float(v)
    v = obj.get("year")
    digits = isinstance(v, str) and v.isascii() and v.isdigit() and int(v) <= INT32[1]
    if v is not None and not ((_is_int(v) and INT32[0] <= v <= INT32[1]) or digits):
        return ("bad", None)
    out["year"] = None if v is None else int(v)
    v = obj.get("num_songs")
    if v is not None and not _is_int(v):
        return ("bad", None)
    out["num_songs"] = v
    return ("ok", out)


def sessions(plays: list[tuple[str, int]], gap_ms: int) -> list[tuple[str, int, int, int]]:
    """(user, first ts, last ts + gap, plays) per session of sorted per-user plays."""
    by_user: dict[str, list[int]] = {}
    for user, ts in plays:
        by_user.setdefault(user, []).append(ts)
    out = []
    for user, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev >= gap_ms:
                out.append((user, start, prev + gap_ms, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((user, start, prev + gap_ms, n))
    return out
