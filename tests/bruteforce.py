"""Plain-Python versions of the extract and refresh rules, for checking the Spark jobs.

They walk records character by character and apply files one at a time,
exactly as the rules are worded, with no attempt at speed.
"""

from __future__ import annotations

import datetime as dt
import re

from civicflow.schemas import TableSpec

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DOUBLE_RE = re.compile(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")


def tokenize(record: str):
    """Fields as (text, quoted) pairs, or None when the record is not valid CSV."""
    fields = []
    i, n = 0, len(record)
    while True:
        if i < n and record[i] == '"':
            j = i + 1
            buf = []
            while True:
                if j >= n:
                    return None
                ch = record[j]
                if ch == '"':
                    if j + 1 < n and record[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(ch)
                j += 1
            fields.append(("".join(buf), True))
            i = j
        else:
            j = i
            while j < n and record[j] not in ',"':
                j += 1
            if j < n and record[j] == '"':
                return None
            fields.append((record[i:j], False))
            i = j
        if i == n:
            return fields
        if record[i] != ",":
            return None
        i += 1


def text_value(field, force_null: bool):
    text, quoted = field
    if not quoted:
        return None if text == "" else text
    if text == "":
        return None if force_null else ""
    return text


def parse_ts(text: str):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?", text)
    if m:
        y, mo, d = int(m[1]), int(m[2]), int(m[3])
        h, mi, s = (int(m[4]), int(m[5]), int(m[6])) if m[4] else (0, 0, 0)
    else:
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2}):(\d{2}) (AM|PM))?", text)
        if m:
            mo, d, y = int(m[1]), int(m[2]), int(m[3])
            if m[4]:
                h12 = int(m[4])
                if not 1 <= h12 <= 12:
                    return None
                h = h12 % 12 + (12 if m[7] == "PM" else 0)
                mi, s = int(m[5]), int(m[6])
            else:
                h, mi, s = 0, 0, 0
        else:
            m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})", text)
            if not m:
                return None
            mo, d, y = int(m[1]), int(m[2]), int(m[3])
            h, mi, s = int(m[4]), int(m[5]), int(m[6])
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def convert(field, dtype: str, force_null: bool, limit):
    """(value, reason) for one field; reason None when it converts."""
    text = text_value(field, force_null)
    if dtype == "string":
        if text is not None and limit is not None and len(text) > limit:
            if len(text.rstrip(" ")) > limit:
                return None, "too_long"
            text = text[:limit]
        return text, None
    if field == ("", True) and not force_null:
        return None, "bad_value"
    if text is None:
        return None, None
    if dtype == "int":
        if INT_RE.match(text) and -(2 ** 31) <= int(text) < 2 ** 31:
            return int(text), None
        return None, "bad_value"
    if dtype == "double":
        if DOUBLE_RE.match(text):
            return float(text), None
        return None, "bad_value"
    value = parse_ts(text)
    return (value, None) if value is not None else (None, "bad_value")


def type_name(spark_type) -> str:
    return {"StringType": "string", "IntegerType": "int", "DoubleType": "double",
            "TimestampNTZType": "timestamp"}[type(spark_type).__name__]


def parse_record(record: str, spec: TableSpec, check_limits: bool = True):
    """(values, failures) of one record; failures is a list of (column, reason)."""
    fields = tokenize(record)
    if fields is None or len(fields) != len(spec.columns):
        return [None] * len(spec.columns), [(None, "field_count")]
    values, failures = [], []
    for (name, t), field in zip(spec.columns, fields):
        limit = spec.max_length.get(name) if check_limits else None
        v, reason = convert(field, type_name(t), name in spec.force_null, limit)
        if reason is None and check_limits and name in spec.required and v is None:
            reason = "missing"
        values.append(v)
        if reason:
            failures.append((name, reason))
    return values, failures


def parse_extract(rows, spec: TableSpec):
    """rows: (file_name, delivered_at, record_no, record) -> parsed dicts of data records."""
    out = []
    for file_name, delivered_at, record_no, record in rows:
        if record_no <= 0:
            continue
        values, failures = parse_record(record, spec)
        out.append(dict(file_name=file_name, delivered_at=delivered_at, record_no=record_no,
                        record=record, values=values, failures=failures))
    return out


def accepted_files(parsed) -> dict[str, dt.datetime]:
    bad = {p["file_name"] for p in parsed if p["failures"]}
    return {p["file_name"]: p["delivered_at"] for p in parsed if p["file_name"] not in bad}


def _order(v):
    return (0,) if v is None else (1, v)


def max_row(rows):
    return max(rows, key=lambda r: tuple(_order(v) for v in r))


def apply_files(stored: list[tuple], parsed, spec: TableSpec, mode: str) -> list[tuple]:
    """Apply accepted files one at a time in delivery order, as the rules word it."""
    names = spec.names
    key_idx = [names.index(k) for k in spec.key]
    files = accepted_files(parsed)
    order = sorted(files, key=lambda f: (files[f], f))
    table = [tuple(r) for r in stored]
    skipped = {"case_source"} if (mode == "gated" and spec.name == "service_requests") else set()
    for f in order:
        rows = [tuple(p["values"]) for p in parsed if p["file_name"] == f]

        def key(r):
            return tuple(r[i] for i in key_idx)

        if mode == "merge":
            ks = {key(r) for r in rows}
            table = [r for r in table if key(r) not in ks] + rows
        else:
            by_key = {}
            for r in rows:
                if all(v is not None for v in key(r)):
                    by_key.setdefault(key(r), []).append(r)
            winners = {k: max_row([tuple(v for c, v in zip(names, r) if c not in skipped) for r in rs])
                       for k, rs in by_key.items()}
            matched = False
            new_table = []
            for r in table:
                k = key(r)
                if all(v is not None for v in k) and k in winners:
                    matched = True
                    w = iter(winners[k])
                    r = tuple(v if c in skipped else next(w) for c, v in zip(names, r))
                new_table.append(r)
            if not matched:
                new_table += [tuple(None if c in skipped else v for c, v in zip(names, r))
                              for r in rows]
            table = new_table
    return table
