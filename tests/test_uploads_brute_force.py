"""Upload ingestion equals a plain-Python reading of the same lines under the same rules."""

import math

import pytest

from tabrisk.plans import uploads

HEADER = ("age,income,loan_amount,credit_utilization,repayment_history,num_existing_loans,"
          "employment_type,age_group,label")
KINDS = ["int", "int", "int", "float", "int", "int", "str", "str", "int"]


def split_fields(line):
    """Split at commas outside double quotes, then unquote enclosed fields."""
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            current.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f if f != "" else None)
    return out


def parse_value(text, kind):
    if text is None:
        return True, None
    if kind == "int":
        body = text[1:] if text.startswith("-") else text
        if not body or not all("0" <= c <= "9" for c in body):
            return False, None
        value = int(text)
        return -2**31 <= value < 2**31, value
    if kind == "float":
        body = text[1:] if text.startswith("-") else text
        mantissa, _, exponent = body.lower().partition("e")
        digits = mantissa.replace(".", "", 1)
        ok = (bool(digits) and all("0" <= c <= "9" for c in digits) and mantissa != "."
              and (exponent == "" or exponent.lstrip("+-").isdigit()))
        if not ok:
            return False, None
        value = float(text)
        return math.isfinite(value), value
    return True, text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingestion_matches_plain_python(spark, data_root, scale):
    data = f"{data_root}/{scale}"
    lines = spark.read.parquet(f"{data}/upload_lines.parquet").collect()
    want_valid, want_bad = {}, set()
    for r in lines:
        if r.line_no == 1:
            if r.line.lstrip("﻿").lower() != HEADER:
                want_bad.add((r.file_name, r.line_no))
            continue
        if r.line == "":
            continue
        fields = split_fields(r.line)
        parsed = [parse_value(f, k) for f, k in zip(fields, KINDS)]
        if len(fields) != 9 or not all(ok for ok, _ in parsed):
            want_bad.add((r.file_name, r.line_no))
        else:
            want_valid[(r.file_name, r.line_no)] = tuple(v for _, v in parsed)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in uploads.ingest_upload_csv(spark, data).collect()}
    bad = {(r.file_name, r.line_no) for r in uploads.upload_quarantine(spark, data).collect()}
    assert set(got) == set(want_valid)
    assert bad == want_bad
    for key, values in want_valid.items():
        assert got[key] == values, key


def test_quality_by_broker_matches_plain_python(spark, data_root):
    import re

    data = f"{data_root}/sf0.01"
    lines = spark.read.parquet(f"{data}/upload_lines.parquet").collect()
    tiers = {r.broker_id: r.tier for r in spark.read.parquet(f"{data}/brokers.parquet").collect()}
    want = {}
    for r in lines:
        m = re.search(r"brk_([0-9]+)/", r.file_name)
        b = int(m.group(1)) if m else None
        w = want.setdefault(b, {"files": set(), "data": 0, "valid": 0, "fc": 0, "bv": 0, "hd": 0})
        w["files"].add(r.file_name)
        if r.line_no == 1:
            w["hd"] += r.line.lstrip("﻿").lower() != HEADER
            continue
        if r.line == "":
            continue
        w["data"] += 1
        fields = split_fields(r.line)
        if len(fields) != 9:
            w["fc"] += 1
        elif all(parse_value(f, k)[0] for f, k in zip(fields, KINDS)):
            w["valid"] += 1
        else:
            w["bv"] += 1
    got = {r.broker_id: r for r in uploads.upload_quality_by_broker(spark, data).collect()}
    assert set(got) == set(want)
    for b, w in want.items():
        r = got[b]
        assert (r.files, r.data_lines, r.valid, r.field_count, r.bad_value, r.bad_header) == (
            len(w["files"]), w["data"], w["valid"], w["fc"], w["bv"], w["hd"])
        assert r.tier == tiers.get(b)
        assert r.quarantined_share == pytest.approx((w["fc"] + w["bv"]) / w["data"])
