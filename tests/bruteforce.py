"""Plain-Python statements of the decoding and validation rules, row by row."""

from __future__ import annotations

import json
import math
import re

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def parse_object(text):
    """The JSON object a message holds (leading byte-order mark ignored), else None."""
    if text is None:
        return None
    if text.startswith("﻿"):
        text = text[1:]
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def decode_field(obj, name, kind):
    if obj is None or name not in obj or obj[name] is None:
        return None
    x = obj[name]
    if kind == "int":
        return x if isinstance(x, int) and not isinstance(x, bool) and INT_MIN <= x <= INT_MAX else None
    if kind == "double":
        if isinstance(x, bool) or not isinstance(x, (int, float)):
            return None
        return float(x) if math.isfinite(x) else None
    return x if isinstance(x, str) else json.dumps(x, separators=(",", ":"))


def kind_of(dtype) -> str:
    name = dtype.simpleString()
    return {"int": "int", "double": "double"}.get(name, "string")


def message_reasons(text, fields):
    obj = parse_object(text)
    if obj is None:
        return ["not_json"]
    missing = [f"missing:{f.name}" for f in fields if f.name not in obj]
    wrong = [f"wrong_type:{f.name}" for f in fields
             if f.name in obj and obj[f.name] is not None and decode_field(obj, f.name, kind_of(f.dataType)) is None]
    return missing + wrong


def request_integer(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x if INT_MIN <= x <= INT_MAX else None
    if isinstance(x, float):
        return int(x) if x.is_integer() and INT_MIN <= x <= INT_MAX else None
    if isinstance(x, str) and re.fullmatch(r"[+-]?[0-9]+", x):
        v = int(x)
        return v if INT_MIN <= v <= INT_MAX else None
    return None


def request_number(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return float(x) if math.isfinite(float(x)) else None
    if isinstance(x, str) and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", x.strip()):
        v = float(x)
        return v if math.isfinite(v) else None
    return None


def validate_request(body, spec):
    """(errors, values) of one request body by the presence and type rules."""
    try:
        obj = json.loads(body)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return ["body"], {n: None for n, _, _ in spec}
    errors, values = [], {}
    for name, kind, presence in spec:
        present = name in obj
        x = obj.get(name)
        parse = {"int": request_integer, "number": request_number,
                 "string": lambda v: v if isinstance(v, str) else None}[kind]
        value = parse(x) if x is not None else None
        if presence == "required":
            bad = not present or x is None or value is None
        else:
            bad = present and x is not None and value is None
            if not present:
                value = presence.split(":", 1)[1] if presence.startswith("optional_default:") else None
        if bad:
            errors.append(name)
        values[name] = value
    if errors:
        values = {n: None for n in values}
    return errors, values
