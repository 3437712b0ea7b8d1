"""A slow, obviously sequential model of the loader, used to check the Spark jobs.

It parses lines character by character, stages, checks and merges snapshots one file at a time
with plain dictionaries, exactly as a row-by-row loader would.  Tests run it on small tables and
compare its output with the distributed jobs.
"""

from __future__ import annotations

import hashlib
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
SHAPES = {
    "incidence": {"labels": 3, "limits": (255, 100, 100), "count_digits": 10},
    "father_age": {"labels": 2, "limits": (255, 100), "count_digits": None},
}


def clean_line(line: str, line_no: int) -> str:
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def split(line: str, delim: str) -> list[str]:
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            j += 1
            while j < n and line[j] != delim:
                j += 1
        else:
            j = i
            while j < n and line[j] != delim:
                j += 1
            fields.append(line[i:j])
        if j >= n:
            return fields
        i = j + 1


def _number(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    if not NUMBER.match(t):
        return None
    try:
        return Decimal(t)
    except InvalidOperation:
        return None


def try_integer(text, digits):
    """(value, overflow)"""
    d = _number(text)
    if d is None:
        return None, False
    v = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    if abs(v) >= 10**digits:
        return None, True
    return v, False


def try_decimal(text):
    d = _number(text)
    if d is None:
        return None
    v = d.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    if abs(v) >= Decimal("1000000000"):
        return None
    return v


def fingerprint(fields, n):
    parts = [(fields[i] if i < len(fields) and fields[i] is not None else "") for i in range(n)]
    return hashlib.md5("|".join(parts).encode("utf-8")).hexdigest()


def name_time(file_name):
    import datetime as dt

    m = re.search(r"(\d{8}_\d{6})\.csv(?:\.gz)?$", file_name)
    return dt.datetime.strptime(m.group(1), "%Y%m%d_%H%M%S")


def files_by_source(lines, datasets):
    """{source_id: {file_name: [(line_no, fields)]}} for lines of registered sources."""
    delim = {d["source_id"]: d["delimiter"] for d in datasets}
    out = {}
    for r in lines:
        sid = r["source_id"]
        if sid not in delim:
            continue
        f = split(clean_line(r["line"], r["line_no"]), delim[sid])
        out.setdefault(sid, {}).setdefault(r["file_name"], []).append((r["line_no"], f))
    for files in out.values():
        for recs in files.values():
            recs.sort(key=lambda x: x[0])
    return out


def strict_ok(records, shape):
    s = SHAPES[shape]
    width = s["labels"] + 2
    for line_no, f in records:
        if line_no == 1:
            continue
        if len(f) != width:
            return False
        if try_integer(f[s["labels"]], 4)[1]:
            return False
        if s["count_digits"] and try_integer(f[s["labels"] + 1], s["count_digits"])[1]:
            return False
        if any(len(f[i]) > lim for i, lim in enumerate(s["limits"])):
            return False
    return True


TARGETS = {
    "incidence": {"shape": "incidence", "labels": (0, 1, 2)},
    "average_age": {"shape": "father_age", "labels": (0,)},
    "father_counts": {"shape": "father_age", "labels": (0, 1)},
}


def route_rows(records, target):
    """(clean rows {key: (measure, hash)}, route row count, duplicate?)"""
    shape = TARGETS[target]["shape"]
    s = SHAPES[shape]
    width = s["labels"] + 2
    n_route, clean, dup = 0, {}, False
    for line_no, f in records:
        if line_no == 1:
            continue
        if target == "average_age":
            if f[1].strip(" ") != "Average age":
                continue
        elif target == "father_counts":
            if f[1].strip(" ") == "Average age":
                continue
        n_route += 1
        year, _ = try_integer(f[s["labels"]], 4)
        if year is None:
            continue
        key = tuple(f[i].strip(" ") for i in TARGETS[target]["labels"]) + (year,)
        if shape == "incidence":
            measure = try_integer(f[s["labels"] + 1], 10)[0]
        else:
            measure = try_decimal(f[s["labels"] + 1])
            if target == "father_counts" and measure is not None:
                measure = int(measure.quantize(Decimal(1), rounding=ROUND_HALF_UP))
        if key in clean:
            dup = True
        clean[key] = (measure, fingerprint(f, width))
    return clean, n_route, dup


def merge(history, clean, run_ts, extract_id):
    """Sequential merge of one snapshot into a list of version dicts (in place)."""
    current = [v for v in history if v["is_current"]]
    for v in current:
        got = clean.get(v["key"])
        if got is None or got[1] != v["record_hash"]:
            v["valid_to"] = run_ts
            v["is_current"] = False
    still = {(v["key"], v["record_hash"]) for v in history if v["is_current"]}
    for key, (measure, h) in clean.items():
        if (key, h) not in still:
            history.append(
                {"key": key, "measure": measure, "valid_from": run_ts, "valid_to": None, "is_current": True,
                 "record_hash": h, "extract_id": extract_id, "loaded_ts": run_ts}
            )


def replay_source(files, shape, target, history=None, extract_of=None):
    """Merge every file of one source in name order; skip rejected, empty-route and duplicate
    files.  ``extract_of(rank, file_name)`` gives the extract id (rank from 1 over all files)."""
    history = [] if history is None else history
    for rank, name in enumerate(sorted(files), start=1):
        recs = files[name]
        if not strict_ok(recs, shape):
            continue
        clean, n_route, dup = route_rows(recs, target)
        if n_route == 0 or dup:
            continue
        merge(history, clean, name_time(name), extract_of(rank, name) if extract_of else rank)
    return history


TARGET_SUFFIXES = {
    "_HISTORY_INCIDENCE": "incidence",
    "_HISTORY_AVERAGE_AGE": "average_age",
    "_HISTORY_FATHER_COUNTS": "father_counts",
}


def pending_files(events, log):
    """{(source_id, file_name): failed_attempts} of listed, not yet loaded snapshot files."""
    raw = {(e["source_id"], e["file_name"]) for e in events
           if e["folder"] == "raw" and (e["file_name"].endswith(".csv") or e["file_name"].endswith(".csv.gz"))}
    done = {(e["source_id"], e["file_name"]) for e in events if e["folder"] == "processed"}
    loaded = {(r["source_id"], r["source_file"]) for r in log
              if r["step_name"] == "raw_to_staging" and r["status"] == "SUCCESS"}
    out = {}
    for key in raw - done - loaded:
        out[key] = sum(1 for r in log if r["step_name"] == "raw_to_staging" and r["status"] == "FAILED"
                       and (r["source_id"], r["source_file"]) == key)
    return out


def one_run(datasets, events, log, files_by):
    """Audit rows (without log_key and error text) of one scheduled run, in event order."""
    e = max((r["extract_id"] for r in log), default=0) + 1
    pend = pending_files(events, log)
    rows = []
    for d in sorted(datasets, key=lambda d: d["source_id"]):
        if d["staging_table"] is None or d["shape"] not in SHAPES:
            continue
        sid = d["source_id"]
        names = sorted(n for (s, n) in pend if s == sid)
        if not names:
            rows.append((e, "raw_to_staging", sid, None, d["staging_table"], "SKIPPED"))
            continue
        name = names[0]
        recs = files_by.get(sid, {}).get(name, [])
        ok = bool(recs) and strict_ok(recs, d["shape"])
        rows.append((e, "raw_to_staging", sid, name, d["staging_table"], "SUCCESS" if ok else "FAILED"))
        if not ok:
            return rows
        for table in d["history_targets"] or []:
            target = next(v for k, v in TARGET_SUFFIXES.items() if table.upper().endswith(k))
            _, _, dup = route_rows(recs, target)
            rows.append((e, "staging_to_ods", sid, None, table, "FAILED" if dup else "SUCCESS"))
            if dup:
                return rows
    return rows


def release_diffs(files, shape, target):
    """(old_file, new_file, key, change, old_value, new_value) between consecutive used files."""
    used = []
    for name in sorted(files):
        recs = files[name]
        if not strict_ok(recs, shape) or not [r for r in recs if r[0] > 1]:
            continue
        clean, _, dup = route_rows(recs, target)
        if not dup:
            used.append((name, clean))
    out = []
    for (old_name, old), (new_name, new) in zip(used, used[1:]):
        for key in set(old) | set(new):
            o, n = old.get(key), new.get(key)
            if o is None:
                change = "added"
            elif n is None:
                change = "withdrawn"
            elif o[1] != n[1]:
                change = "revised"
            else:
                continue
            def value(v):
                return None if v is None or v[0] is None else float(v[0])

            out.append((old_name, new_name, tuple(str(k) for k in key), change, value(o), value(n)))
    return out


LABELS = {"incidence": 3, "father_age": 2, "prevalence": 2, "rating": 4}


def member_codes(metadata):
    """{(source_id, position, label): code} by the latest response that lists the label."""
    codes = {}
    for m in sorted(metadata, key=lambda m: (m["fetched_at"], m["file_name"])):
        for i, v in enumerate(v for v in m["variables"] if not v["time"]):
            for code, label in reversed(list(zip(v["values"], v["value_texts"], strict=True))):
                codes[m["source_id"], i, label] = code
    return codes


def coded_cells(records, source, shape, codes):
    """{(year, member codes): (measure, labels)} of one file, or None if it has no records, the strict load
    rejects it or its records disagree on a key."""
    n, is_count = LABELS[shape], shape == "incidence"
    records = [f for line_no, f in records if line_no > 1]
    cells = {}
    for f in records:
        if len(f) != n + 2 or try_integer(f[n], 4)[1] or is_count and try_integer(f[n + 1], 10)[1] or any(len(x) > (100 if i else 255) for i, x in enumerate(f[:n])):
            return None
        labels = tuple(x.strip(" ") for x in f[:n])
        year = try_integer(f[n], 4)[0]
        value = try_integer(f[n + 1], 10)[0] if is_count else try_decimal(f[n + 1])
        if year is not None:
            key = (int(year), tuple(codes.get((source, i, x), x) for i, x in enumerate(labels)))
            cells.setdefault(key, set()).add((None if value is None else Decimal(value), labels))
    if not records or any(len(c) > 1 for c in cells.values()):
        return None
    return {key: next(iter(c)) for key, c in cells.items()}
