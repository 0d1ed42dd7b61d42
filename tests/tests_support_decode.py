"""Plain-Python decoding of standard-JSON listing payloads, for comparison in tests."""

import json
import math

INT_FIELDS = {"houseAge", "numberOfRooms", "numberOfBedrooms"}
ORDER = ["mediumIncome", "houseAge", "numberOfRooms", "numberOfBedrooms", "population",
         "averageOccupation", "latitude", "longitude"]


def brute_force_decode(value: bytes):
    """Plain-Python decoding of standard-JSON payloads; None when the payload is not standard JSON."""
    text = value.decode("utf-8")
    stripped = text.lstrip(" \t\r\n")
    if not stripped.startswith("{"):
        return "value", {}
    try:
        obj, _ = json.JSONDecoder(parse_constant=lambda c: {"non-number": c}).raw_decode(stripped)
    except ValueError:
        return None
    out = {}

    def number(v):
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, str):
            # A string counts if it is a JSON number itself.
            try:
                v = json.loads(v, parse_constant=lambda c: None)
            except ValueError:
                return None
        if isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v):
            return float(v)
        return None

    for name in ORDER:
        x = number(obj.get(name))
        if x is None:
            return name, {}
        if name in INT_FIELDS:
            t = int(x)
            if not -(2**31) <= t < 2**31:
                return name, {}
            x = t
        out[name] = x
    price = obj.get("price")
    if price is None:
        out["price"] = 0.0
    else:
        p = number(price)
        if p is None:
            return "price", {}
        out["price"] = p
    return None, out
