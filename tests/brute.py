"""Plain-Python readings of the message and tag-call rules, for brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import re

FIELDS = (
    "post_id", "subreddit", "title", "author", "score", "num_comments", "upvote_ratio", "permalink",
    "url", "over_18", "is_video", "domain", "flair", "created_utc", "fetched_at",
)
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$")


def _time(v):
    if not isinstance(v, str) or not ISO.match(v):
        raise TypeError
    parsed = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def _int(v):
    if isinstance(v, bool):
        raise TypeError
    if isinstance(v, (int, float)) and float(v).is_integer():
        out = int(v)
    elif isinstance(v, str) and re.match(r"^\s*[+-]?\d+\s*$", v):
        out = int(v)
    else:
        raise TypeError
    if not -(2**31) <= out < 2**31:
        raise TypeError
    return out


def _ratio(v):
    if isinstance(v, bool) or not isinstance(v, (int, float, str)):
        raise TypeError
    return float(v)


def decode_message(value: bytes):
    """(reason, None) for a rejected message, (None, record) for an accepted one."""
    if value is None:
        return "not_json", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        doc = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_json", None
    if any(f not in doc for f in FIELDS if f != "flair"):
        return "missing_key", None
    if any(doc[f] is None for f in ("post_id", "subreddit", "title", "fetched_at")):
        return "null_required", None
    try:
        out = {}
        for f in ("post_id", "subreddit", "title"):
            if not isinstance(doc[f], str):
                raise TypeError
            out[f] = doc[f]
        for f in ("author", "permalink", "url", "domain", "flair"):
            v = doc.get(f)
            if v is not None and not isinstance(v, str):
                raise TypeError
            out[f] = v
        for f in ("score", "num_comments"):
            out[f] = None if doc[f] is None else _int(doc[f])
        out["upvote_ratio"] = None if doc["upvote_ratio"] is None else _ratio(doc["upvote_ratio"])
        for f in ("over_18", "is_video"):
            if doc[f] is not None and not isinstance(doc[f], bool):
                raise TypeError
            out[f] = doc[f]
        out["created_utc"] = None if doc["created_utc"] is None else _time(doc["created_utc"])
        out["fetched_at"] = _time(doc["fetched_at"])
    except (TypeError, ValueError):
        return "bad_type", None
    return None, out


def call_outcome(response, error):
    """'failed', 'empty' or 'usable', and the results of a usable answer."""
    if error is not None or response is None:
        return "failed", []
    if response == "":
        return "empty", []
    try:
        doc = json.loads(response)
    except ValueError:
        return "failed", []
    if not isinstance(doc, dict):
        return "failed", []
    if "results" not in doc:
        return "empty", []
    results = doc["results"]
    if not isinstance(results, list):
        return "failed", []
    for r in results:
        if not isinstance(r, dict) or any(k not in r for k in ("post_id", "sentiment", "topic")):
            return "failed", []
    return "usable", results


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))
