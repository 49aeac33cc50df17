"""Slow, obviously-correct Python versions of a few jobs, for cross-checks.

They follow the written rules one record at a time and are only meant for
the small test tables.
"""

from __future__ import annotations

import json
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

WIRE = ["orderId", "userName", "gender", "goods", "goodsType", "brand", "orderTime",
        "orderTimeSeries", "price", "num", "totalPrice", "status", "address", "phone"]


def is_blank(value):
    if value is None:
        return True
    return all(ch in " \t\r\n\f\v" or unicodedata.category(ch) == "Zs" for ch in value)


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _decimal(text):
    if text is None:
        return None
    try:
        d = Decimal(text.strip())
    except (InvalidOperation, AttributeError):
        return None
    return d if d.is_finite() else None


def _integral(text, bits):
    d = _decimal(text)
    if d is None or d != d.to_integral_value():
        return None
    i = int(d)
    return i if -(1 << (bits - 1)) <= i < (1 << (bits - 1)) else None


def _money(text):
    d = _decimal(text)
    if d is None:
        return None
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 16 else None


def parse_object(value):
    """The first JSON object at the start of the trimmed text, or None."""
    t = value.strip()
    if not t.startswith("{"):
        return None
    if t.startswith("{'"):
        t = t.replace("'", '"')
    t = re.sub(r'([{,]\s*)([A-Za-z_]\w*)\s*:', r'\1"\2":', t)
    try:
        obj, _ = json.JSONDecoder().raw_decode(t)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def decode(value):
    """(decoded, fields) for a non-blank message, following the decode rules."""
    obj = parse_object(value)
    if obj is None:
        return False, {k: None for k in WIRE}
    return True, {k: _text(obj.get(k)) for k in WIRE}


def typed(fields):
    return {
        "order_id": fields["orderId"], "user_name": fields["userName"],
        "gender": fields["gender"], "goods": fields["goods"], "goods_type": fields["goodsType"],
        "brand": fields["brand"], "order_time": fields["orderTime"],
        "event_ms": _integral(fields["orderTimeSeries"], 64), "price": _money(fields["price"]),
        "num": _integral(fields["num"], 32), "total_price": _money(fields["totalPrice"]),
        "status": fields["status"], "address": fields["address"],
        "phone": _integral(fields["phone"], 64),
        "total_exact": _decimal(fields["totalPrice"]),
    }


def valid(decoded, t):
    return decoded and t["event_ms"] is not None and t["num"] is not None \
        and t["total_price"] is not None


def late_flags(rows, size_ms=60_000, delay_ms=3000):
    """rows: (order key, event_ms) in arrival order -> list of is_late."""
    seen = None
    out = []
    for _, ev in rows:
        end = ev - ev % size_ms + size_ms
        out.append(seen is not None and end <= seen - delay_ms)
        seen = ev if seen is None else max(seen, ev)
    return out
