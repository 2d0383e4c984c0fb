"""Naive pure-Python reference implementations of logic that cannot be expressed in SQL."""

import csv
import datetime
import io
import re
from collections import defaultdict
from math import exp, inf, isnan, log, sqrt
from statistics import fmean, median, pstdev

import pyarrow.parquet as pq

csv.field_size_limit(10**8)


def read_dataset_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _loess(values, weights, span, x):
    """Return the local linear fit at ``x``, or None if all neighbours have zero weight."""
    neighbours = sorted(range(len(values)), key=lambda i: abs(i - x))[:span]
    bandwidth = abs(neighbours[-1] - x) + (span - len(neighbours)) // 2
    fit_weights = {
        i: weights[i] * (1 - (abs(i - x) / bandwidth) ** 3) ** 3 for i in neighbours
    }
    total = sum(fit_weights.values())
    if total <= 0:
        return None
    mean_x = sum(fit_weights[i] * i for i in neighbours) / total
    mean_y = sum(fit_weights[i] * values[i] for i in neighbours) / total
    variance = sum(fit_weights[i] * (i - mean_x) ** 2 for i in neighbours) / total
    if sqrt(variance) <= 0.001 * (len(values) - 1):
        return mean_y
    slope = (
        sum(fit_weights[i] * (i - mean_x) * values[i] for i in neighbours)
        / total
        / variance
    )
    return mean_y + slope * (x - mean_x)


def _loess_smooth(values, weights, span):
    fits = [_loess(values, weights, span, x) for x in range(len(values))]
    return [value if fit is None else fit for fit, value in zip(fits, values)]


def stl_decompose(
    positive_values: list[float],
    period: int = 7,
    trend_span: int = 15,
    low_pass_span: int = 9,
) -> tuple[list[float], list[float]]:
    """Return the trend and seasonal factors from robust STL, fitted one point at a time."""
    logs = [log(value) for value in positive_values]
    size = len(positive_values)
    trend, weights = [0.0] * size, [1.0] * size
    for _ in range(16):
        for _ in range(2):
            cycle = [0.0] * (size + 2 * period)
            for phase in range(period):
                subseries = [logs[i] - trend[i] for i in range(phase, size, period)]
                sub_weights = weights[phase::period]
                fitted = _loess_smooth(subseries, sub_weights, 7)
                before, after = (
                    _loess(subseries, sub_weights, 7, x) for x in (-1, len(subseries))
                )
                before = fitted[0] if before is None else before
                cycle[phase::period] = [
                    before,
                    *fitted,
                    fitted[-1] if after is None else after,
                ]
            low_pass = cycle
            for width in (period, period, 3):
                low_pass = [
                    fmean(low_pass[i : i + width])
                    for i in range(len(low_pass) - width + 1)
                ]
            low_pass = _loess_smooth(low_pass, [1.0] * size, low_pass_span)
            seasonal = [c - lp for c, lp in zip(cycle[period:], low_pass)]
            trend = _loess_smooth(
                [y - s for y, s in zip(logs, seasonal)], weights, trend_span
            )
        residuals = [abs(y - t - s) for y, t, s in zip(logs, trend, seasonal)]
        cutoff = 6 * median(residuals)
        scaled = [residual / cutoff if cutoff else 0 for residual in residuals]
        weights = [
            1 if u <= 0.001 else (1 - u * u) ** 2 if u <= 0.999 else 0 for u in scaled
        ]
    return list(map(exp, trend)), list(map(exp, seasonal))


def build_monthly_curves(
    rows: list[dict],
    key: str,
    date_col: str,
    value_col: str,
    dates: list[datetime.date],
) -> dict:
    """Return standardised monthly totals per key over the months spanned by ``dates``."""
    first_month, last_month = (
        12 * date.year + date.month for date in (min(dates), max(dates))
    )
    totals = defaultdict(lambda: defaultdict(float))
    for row in rows:
        if row[key] is not None and row[date_col] is not None:
            is_missing = row[value_col] is None or isnan(row[value_col])
            totals[row[key]][12 * row[date_col].year + row[date_col].month] += (
                0 if is_missing else row[value_col]
            )
    curves = {}
    for name, by_month in totals.items():
        points = [by_month[month] for month in range(first_month, last_month + 1)]
        mean, stddev = fmean(points), pstdev(points)
        curves[name] = [(point - mean) / stddev if stddev else 0.0 for point in points]
    return curves


def dtw_distance(left: list[float], right: list[float], band: int = 2) -> float:
    cost = defaultdict(lambda: inf, {(-1, -1): 0.0})
    for i in range(len(left)):
        for j in range(max(0, i - band), min(len(right), i + band + 1)):
            squared_diff = (left[i] - right[j]) ** 2
            cost[i, j] = squared_diff + min(
                cost[i - 1, j], cost[i, j - 1], cost[i - 1, j - 1]
            )
    return sqrt(cost[len(left) - 1, len(right) - 1])


def parse_csv_rows(content: str | None) -> list[list[str]]:
    """Parse the header and records with ``csv.reader``. Only LF and CRLF are line terminators."""
    text = re.sub("\r(?!\n)", "\x1f", (content or "").removeprefix("﻿"))
    rows = csv.reader(io.StringIO(text, newline=""))
    return [[field.replace("\x1f", "\r") for field in row] for row in rows if row]


def _is_iso_date(text: str) -> bool:
    try:
        return datetime.date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def read_delivery(
    file_type: str, content: str | None
) -> tuple[str, int | None, list[dict]]:
    """Return a file's status, first invalid record number and, if it is valid, typed records."""
    date_col, amount_col = (
        ("period", "sales") if file_type == "history" else ("date", "orders")
    )
    string_cols = ["category"] if file_type == "history" else ["art", "category"]
    if not (rows := parse_csv_rows(content)):
        return "empty", None, []
    header, *rows = rows
    if any(header.count(name) != 1 for name in (date_col, amount_col, *string_cols)):
        return "bad_header", None, []
    checks = {
        "bad_shape": lambda row: len(row) == len(header),
        "bad_date": lambda row: not row[header.index(date_col)]
        or _is_iso_date(row[header.index(date_col)]),
        "bad_number": lambda row: re.fullmatch(
            r"(?a)(-?\d+(\.\d+)?)?", row[header.index(amount_col)]
        ),
    }
    for status, is_valid in checks.items():
        for record_number, row in enumerate(rows, start=1):
            if not is_valid(row):
                return status, record_number, []
    records = []
    for row in rows:
        raw_record = {name: field or None for name, field in zip(header, row)}
        record = {name: raw_record[name] for name in string_cols}
        record["date"] = raw_record[date_col] and datetime.date.fromisoformat(
            raw_record[date_col]
        )
        record["amount"] = raw_record[amount_col] and float(raw_record[amount_col])
        records.append(record)
    return "ok", None, records
