"""A plain-Python statement of the cleaning rules, one line at a time, used to
check the Spark cleaning job row for row."""

from __future__ import annotations

import datetime as dt
import json
import re

_DATE = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")
_LONG = (-(2 ** 63), 2 ** 63 - 1)
_INT = (-(2 ** 31), 2 ** 31 - 1)


def _long(v, bounds=_LONG):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if bounds[0] <= v <= bounds[1] else None


def _double(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _str(v):
    return v if isinstance(v, str) else None


def _names(arr):
    if not isinstance(arr, list):
        return ""
    return "|".join(e["name"] for e in arr if isinstance(e, dict) and isinstance(e.get("name"), str))


def parse(line: str):
    """The JSON object of a line, or None when the line is not one JSON object."""
    try:
        doc = json.loads(line)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def release_year(date):
    if not isinstance(date, str):
        return None
    m = _DATE.match(date)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))).year
    except ValueError:
        return None


def reject_reason(line: str):
    if line.strip() == "":
        return None
    doc = parse(line)
    if doc is None:
        return "malformed"
    if _str(doc.get("status")) != "Released":
        return "not_released"
    if _long(doc.get("id")) is None:
        return "missing_id"
    if _str(doc.get("title")) is None:
        return "missing_title"
    if _str(doc.get("release_date")) is None:
        return "missing_date"
    return None


def clean(line: str):
    """The catalogue row of a line as a tuple in stored column order, or None when dropped."""
    doc = parse(line)
    if doc is None or reject_reason(line) is not None:
        return None
    budget = _long(doc.get("budget"))
    revenue = _long(doc.get("revenue"))
    budget = None if budget == 0 else budget
    revenue = None if revenue == 0 else revenue
    coll = doc.get("belongs_to_collection")
    credits = doc.get("credits") if isinstance(doc.get("credits"), dict) else None
    cast = credits.get("cast") if credits is not None else None
    crew = credits.get("crew") if credits is not None else None
    cast = cast if isinstance(cast, list) else None
    crew = crew if isinstance(crew, list) else None
    director = "Unknown"
    for member in crew or []:
        if isinstance(member, dict) and _str(member.get("job")) == "Director":
            director = _str(member.get("name")) or "Unknown"
            break
    return (
        _long(doc.get("id")), _str(doc.get("title")), _str(doc.get("tagline")), _str(doc.get("release_date")),
        _names(doc.get("genres")),
        _str(coll.get("name")) if isinstance(coll, dict) else None,
        _str(doc.get("original_language")),
        budget / 1e6 if budget is not None else None,
        revenue / 1e6 if revenue is not None else None,
        _names(doc.get("production_companies")), _names(doc.get("production_countries")),
        _long(doc.get("vote_count")), _double(doc.get("vote_average")), _double(doc.get("popularity")),
        _long(doc.get("runtime"), _INT), _str(doc.get("overview")), _names(doc.get("spoken_languages")),
        _str(doc.get("poster_path")),
        _names(cast), len(cast) if cast is not None else None, director, len(crew) if crew is not None else None,
        revenue - budget if revenue is not None and budget is not None else None,
        revenue / budget if revenue is not None and budget is not None and budget > 0 else None,
        release_year(doc.get("release_date")),
    )
