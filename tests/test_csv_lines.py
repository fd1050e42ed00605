"""CSV-line ingest against a brute-force parser written independently in
plain Python (a character state machine rather than regular expressions)."""

from __future__ import annotations

import datetime
import re

import pytest

from basketlens.schema import ACTION_COLUMNS, LOG_FIELDS
from basketlens.sources.csv_lines import HEADER, bad_lines, classify_lines, good_actions

INT = re.compile(r"-?[0-9]+")
NUM = re.compile(r"-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?")
TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})")
OPTIONAL = {"age_range", "city_level", "shop_register_date"}


def split_fields(text):
    """RFC 4180 fields of one line, or None when the quoting is malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(text[i])
                i += 1
            fields.append("".join(buf))
            if i == n:
                return fields
            if text[i] != ",":
                return None
            i += 1
        else:
            j = text.find(",", i)
            chunk = text[i:] if j < 0 else text[i:j]
            if '"' in chunk:
                return None
            fields.append(chunk)
            if j < 0:
                return fields
            i = j + 1


def convert(name, kind, raw):
    """(ok, value) for one field."""
    if raw == "":
        return (name in OPTIONAL), None
    if kind in ("bigint", "int"):
        if name in ("age_range", "city_level"):
            if not NUM.fullmatch(raw):
                return False, None
            x = float(raw)
            if x != int(x) or abs(x) >= 2**31:
                return False, None
            return True, int(x)
        if not INT.fullmatch(raw):
            return False, None
        v = int(raw)
        limit = 2**63 if kind == "bigint" else 2**31
        return (-limit <= v < limit), v
    if kind == "double":
        return (True, float(raw)) if NUM.fullmatch(raw) else (False, None)
    if kind == "timestamp_ntz":
        m = TIME.fullmatch(raw)
        if not m:
            return False, None
        try:
            return True, datetime.datetime(*map(int, m.groups()))
        except ValueError:
            return False, None
    return True, raw


def brute_force(line):
    text = line[:-1] if line.endswith("\r") else line
    if text.startswith("﻿"):
        text = text[1:]
    if text == "" or text == HEADER:
        return "skip", None
    fields = split_fields(text)
    if fields is None or len(fields) != len(ACTION_COLUMNS):
        return "bad", None
    values = []
    for (name, dtype), raw in zip(LOG_FIELDS, fields):
        ok, v = convert(name, dtype.simpleString(), raw)
        if not ok:
            return "bad", None
        values.append(v)
    return "good", tuple(values)


def _expected(rows):
    good, bad = {}, set()
    for r in rows:
        status, values = brute_force(r.line)
        if status == "good":
            good[(r.file_name, r.line_number)] = values
        elif status == "bad":
            bad.add((r.file_name, r.line_number, r.line))
    return good, bad


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_extract_matches_brute_force(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/log_lines.parquet")
    good, bad = _expected(lines.collect())
    got_good = {(r.file_name, r.line_number): tuple(r[c] for c in ACTION_COLUMNS) for r in good_actions(lines).collect()}
    got_bad = {(r.file_name, r.line_number, r.line) for r in bad_lines(lines).collect()}
    assert got_bad == bad
    assert got_good.keys() == good.keys()
    for key, values in good.items():
        assert got_good[key] == values, key


GOOD = ('10,20,2018-04-01 00:19:00,30,PageView,5.0,F,2015-04-27 13:20:43,3,,'
        '"Brand, ""quoted""",40,手机,2016-10-11 00:00:00,50,6,7,,家用电器,8.2')

# Made-up lines for the edge cases of the format.
CASES = [
    (GOOD, "good"),
    (GOOD + "\r", "good"),
    ("﻿" + GOOD, "good"),
    (GOOD + "\r\r", "bad"),
    ("", "skip"),
    ("\r", "skip"),
    (HEADER, "skip"),
    ("﻿" + HEADER + "\r", "skip"),
    (GOOD + ",", "bad"),
    (GOOD.rsplit(",", 1)[0], "bad"),
    (GOOD.replace("2018-04-01 00:19:00", "2018-02-30 00:19:00"), "bad"),
    (GOOD.replace("2018-04-01 00:19:00", "2018-4-01 00:19:00"), "bad"),
    (GOOD.replace(",5.0,F", ",5.5,F"), "bad"),
    (GOOD.replace(",5.0,F", ",5,F"), "good"),
    (GOOD.replace(",5.0,F", ",,F"), "good"),
    (GOOD.replace("10,20,", "N/A,20,", 1), "bad"),
    (GOOD.replace(",40,", ",,"), "bad"),
    (GOOD.replace(",PageView,", ",,"), "bad"),
    (GOOD.replace(",PageView,", ", PageView ,"), "good"),
    (GOOD.replace('"Brand, ""quoted"""', 'Bra"nd'), "bad"),
    (GOOD.replace('"Brand, ""quoted"""', '"unclosed'), "bad"),
    (GOOD.replace(",8.2", ",abc"), "bad"),
]


def test_edge_case_lines(spark):
    rows = [("f.csv", i + 1, line) for i, (line, _) in enumerate(CASES)]
    lines = spark.createDataFrame(rows, "file_name string, line_number bigint, line string")
    got = {r.line_number: r.status for r in classify_lines(lines).collect()}
    for i, (line, expected) in enumerate(CASES):
        assert got[i + 1] == expected, line
        assert brute_force(line)[0] == expected, line
    parsed = good_actions(lines.filter("line_number = 1")).collect()[0]
    assert parsed.brand == 'Brand, "quoted"'
    assert parsed.age_range == 5 and parsed.city_level is None and parsed.shop_register_date is None
    spaced = good_actions(lines.filter("line_number = 19")).collect()[0]
    assert spaced.type == " PageView "


def test_lines_of_any_length(spark):
    """Made-up lines that overflow naive patterns and splitters."""
    good = ["1", "2", "2018-04-01 10:00:00", "3", "Order", "5.0", "F", "2018-01-01 00:00:00", "3", "", "BRAND", "4", "tag",
            "2018-01-01 00:00:00", "5", "6", "7", "", "shop", "9.5"]
    line = lambda brand: ",".join(good).replace("BRAND", brand)
    lines = [line('"' + "x" * 200_000 + '"'), line('"' + '""' * 100_000 + '"'), "," * 30_000, '"' * 99_999]
    frame = spark.createDataFrame([("f", n, text) for n, text in enumerate(lines)], "file_name string, line_number bigint, line string")
    found = {r.line_number: (r.status, r.brand) for r in classify_lines(frame).collect()}
    assert found == {0: ("good", "x" * 200_000), 1: ("good", '"' * 100_000), 2: ("bad", None), 3: ("bad", None)}
