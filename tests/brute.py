"""Plain-Python statements of the raw-file and load rules, for comparison in tests.

These walk rows one by one with the standard library, the slow and obvious way, so
that the Spark jobs can be checked against an independent reading of the rules.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

from listenhouse import schemas

JSON_SPACE = " \t\n\r"
BLANK = re.compile(r"^[ \t\n\x0b\f\r]*$")


def _no_constant(name):
    raise ValueError(name)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def strict_loads(text: str):
    return json.loads(
        text, parse_constant=_no_constant, object_pairs_hook=_no_duplicates, parse_float=Decimal
    )


def state(text: str) -> str:
    if BLANK.match(text):
        return "blank"
    try:
        value = strict_loads(text)
    except ValueError:
        return "malformed"
    return "object" if isinstance(value, dict) else "not_an_object"


def date_parts(file_path: str) -> list[str]:
    base = file_path.rsplit("/", 1)[-1]
    return base.replace("-events.json", "").split("-")


def is_json_file(file_path: str) -> bool:
    return file_path.rsplit("/", 1)[-1].endswith(".json")


def scan_lines(rows):
    """``(file_path, line_number, parsed object)`` of valid lines of ``.json`` files."""
    return [(f, n, strict_loads(line)) for f, n, line in rows if is_json_file(f) and state(line) == "object"]


def line_rejects(rows):
    out = []
    for f, n, line in rows:
        if not is_json_file(f):
            continue
        s = state(line)
        if s == "blank":
            continue
        if len(date_parts(f)) != 3:
            out.append((f, n, "bad_file_name"))
        elif s != "object":
            out.append((f, n, s))
    return out


def compacted_events(rows):
    out = []
    for f, n, value in scan_lines(rows):
        parts = date_parts(f)
        if len(parts) != 3:
            continue
        record = dict(value)
        record.update(dict(zip(schemas.FILE_DATE_COLUMNS, parts)))
        out.append((f, n, record))
    return out


def document_state(body: str) -> str:
    if BLANK.match(body):
        return "blank"
    decoder = json.JSONDecoder(parse_constant=_no_constant, object_pairs_hook=_no_duplicates)
    i, n, values, first = 0, len(body), [], None
    while i < n and body[i] in JSON_SPACE:
        i += 1
    while i < n:
        try:
            value, end = decoder.raw_decode(body, i)
        except ValueError:
            return "malformed"
        values.append(value)
        j = end
        while j < n and body[j] in JSON_SPACE:
            j += 1
        if j < n and j == end:
            return "malformed"
        i = j
    if len(values) >= 2:
        return "multiple_documents"
    first = values[0] if values else None
    return "object" if isinstance(first, dict) else "not_an_object"


def scan_documents(files):
    return [(f, strict_loads(b)) for f, b in files if is_json_file(f) and document_state(b) == "object"]


def document_rejects(files):
    return [(f, s) for f, b in files if is_json_file(f) for s in [document_state(b)] if s not in ("blank", "object")]


_MISSING = object()


def _lookup(record: dict, path: str):
    key = path[len("$['"):-len("']")]
    return record.get(key, _MISSING)


def coerce(value, data_type: str, max_bytes: int | None):
    """``(value, ok)`` under the load rules."""
    if value is _MISSING or value is None:
        return None, True
    if data_type == "string":
        if isinstance(value, bool) or isinstance(value, (dict, list)):
            return None, False
        if isinstance(value, str):
            text = value
        elif isinstance(value, int):
            text = str(value)
        elif isinstance(value, Decimal) and value == value.to_integral_value():
            text = str(int(value))
        else:
            return None, False
        return text, len(text.encode("utf-8")) <= (max_bytes or 1 << 30)
    if data_type in ("int", "bigint"):
        bits = 32 if data_type == "int" else 64
        if isinstance(value, bool) or not isinstance(value, (int, Decimal)):
            return None, False
        if isinstance(value, Decimal):
            if value != value.to_integral_value():
                return None, False
            value = int(value)
        ok = -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        return (value if ok else None), ok
    precision, scale = (int(x) for x in data_type[len("decimal("):-1].split(","))
    if isinstance(value, bool) or not isinstance(value, (int, Decimal)):
        return None, False
    q = Decimal(value).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    ok = abs(q) < Decimal(10) ** (precision - scale)
    return (q if ok else None), ok


def load(record: dict, rules):
    """``(row, first failing column or None)`` for one record."""
    row, bad = [], None
    for name, path, data_type, max_bytes in rules:
        value, ok = coerce(_lookup(record, path), data_type, max_bytes)
        row.append(value)
        if not ok and bad is None:
            bad = name
    return tuple(row), bad


def event_rules(paths):
    out = []
    for f, p in zip(schemas.LOG_DATA.fields, paths):
        t = f.dataType.simpleString()
        limit = (schemas.GENDER_BYTES if f.name == "gender" else schemas.STRING_BYTES) if t == "string" else None
        out.append((f.name, p, t, limit))
    return out


def song_rules():
    return [
        (f.name, f"$['{f.name}']", f.dataType.simpleString(), schemas.STRING_BYTES if f.dataType.simpleString() == "string" else None)
        for f in schemas.SONG_DATA.fields
    ]
