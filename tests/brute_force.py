"""Plain-Python statements of the response rules, used to check the Spark plans.

They classify one body at a time with the standard ``json`` module (which
reads NaN literals as numbers) and pick winners with sorted lists, so they
share no code with the library.
"""

from __future__ import annotations

import json
import math

CRITICAL = ("dt", "sunrise", "sunset", "temp")
BIGINT_MEMBERS = ("sunrise", "sunset", "pressure", "humidity", "clouds", "visibility", "wind_deg")
DOUBLE_MEMBERS = ("temp", "feels_like", "dew_point", "uvi", "wind_speed", "wind_gust")


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def parse(body):
    if body is None:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def status(body) -> str:
    obj = parse(body)
    if obj is None:
        return "bad_json"
    cur = obj.get("current")
    if isinstance(cur, dict) and any(k in cur and cur[k] is not None and not _is_number(cur[k]) for k in CRITICAL):
        return "bad_json"
    if not isinstance(cur, dict):
        return "no_current"
    if cur.get("dt") is None:
        return "no_dt"
    return "ok"


def _number(v):
    if _is_number(v):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, str):
        try:
            f = float(v)
        except ValueError:
            return None
        return None if math.isnan(f) else f
    return None


def _bigint(v):
    f = _number(v)
    return None if f is None or math.isinf(f) else int(f)


def current_members(body) -> dict:
    """The flat members of ``current`` of a good body."""
    cur = parse(body)["current"]
    out = {"dt": _bigint(cur.get("dt"))}
    for k in BIGINT_MEMBERS:
        out[k] = _bigint(cur.get(k))
    for k in DOUBLE_MEMBERS:
        out[k] = _number(cur.get(k))
    snow = cur.get("snow")
    out["snow_1h"] = _number(snow.get("1h")) if isinstance(snow, dict) else None
    return out


def hourly_count(body):
    obj = parse(body)
    if obj is None:
        return None
    hourly = obj.get("hourly")
    return len(hourly) if isinstance(hourly, list) else None


def latest(rows: list[dict]) -> dict | None:
    """The row with the latest fetched_at, then the highest response_id."""
    return max(rows, key=lambda r: (r["fetched_at"], r["response_id"]), default=None)


class _Int:
    pass


class _Num:
    pass


def json_paths(body) -> set[tuple[str, str]]:
    """(path, JSON type) pairs of a body that is a JSON object, else an empty set."""
    if body is None:
        return set()
    try:
        obj = json.loads(body, parse_int=lambda s: _Int(), parse_float=lambda s: _Num(), parse_constant=lambda s: _Num())
    except ValueError:
        return set()
    if not isinstance(obj, dict):
        return set()
    out: set[tuple[str, str]] = set()

    def kind(v) -> str:
        if isinstance(v, dict):
            return "object"
        if isinstance(v, list):
            return "array"
        if isinstance(v, str):
            return "string"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, _Int):
            return "integer"
        if isinstance(v, _Num):
            return "number"
        return "null"

    def walk(value, path):
        out.add((path, kind(value)))
        if isinstance(value, dict):
            for k, v in value.items():
                walk(v, f"{path}.{k}")
        elif isinstance(value, list):
            for v in value:
                walk(v, f"{path}[]")

    for k, v in obj.items():
        walk(v, k)
    return out


HOURLY_BIGINT = ("dt", "pressure", "humidity", "clouds", "wind_deg")
HOURLY_DOUBLE = ("temp", "feels_like", "wind_speed")


def hourly_rows(body) -> list[dict]:
    """One dict per hourly element and weather element, members flattened with the hourly_ prefix."""
    obj = parse(body)
    if obj is None or not isinstance(obj.get("hourly"), list):
        return []
    rows = []
    for el in obj["hourly"]:
        el = el if isinstance(el, dict) else {}
        base = {
            "hourly_dt": _bigint(el.get("dt")), "hourly_temp": _number(el.get("temp")),
            "hourly_feels_like": _number(el.get("feels_like")), "hourly_pressure": _bigint(el.get("pressure")),
            "hourly_humidity": _bigint(el.get("humidity")), "hourly_clouds": _bigint(el.get("clouds")),
            "hourly_wind_speed": _number(el.get("wind_speed")), "hourly_wind_deg": _bigint(el.get("wind_deg")),
        }
        weather = el.get("weather") if isinstance(el.get("weather"), list) and el.get("weather") else [None]
        for w in weather:
            w = w if isinstance(w, dict) else {}
            rows.append({
                **base, "hourly_weather_id": _bigint(w.get("id")), "hourly_weather_main": w.get("main"),
                "hourly_weather_description": w.get("description"), "hourly_weather_icon": w.get("icon"),
            })
    return rows
