"""Naive single-machine reference implementations of the file processing jobs and logistic regression."""

import csv
import io
import math
import re
from datetime import datetime

import numpy as np

from pledgemill import schema

SNAPSHOT_YEAR_BY_FILENAME = {"campaigns-201612.csv": 2016, "campaigns-201801.csv": 2018}

# Strings treated as null in an export.
NULL_MARKERS = {
    *(
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
    ),
    *("<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"),
}


def get_snapshot_year(path):
    return SNAPSHOT_YEAR_BY_FILENAME.get(path.rsplit("/", 1)[-1].lower())


def decode(path, content):
    """Return a file's decoded text and the name of its encoding."""
    if get_snapshot_year(path) != 2016:
        try:
            return content.decode("utf-8-sig"), "UTF-8"
        except UnicodeDecodeError:
            pass
    return content.decode("latin-1"), "ISO-8859-1"


def parse_csv_records(text):
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def is_cut_off(path, content):
    """Return whether the file ends inside a quoted field, in which case appending a line adds no record."""
    text = decode(path, content)[0]
    return len(parse_csv_records(text + "\nx")) == len(parse_csv_records(text))


def parse_csv_file(path, content):
    """Return the header and records, dropping the last record if it has an unclosed quote."""
    rows = parse_csv_records(decode(path, content)[0])
    rows = rows[:-1] if is_cut_off(path, content) else rows
    return (rows[0], rows[1:]) if rows else ([], [])


def normalize_column_names(header):
    names = [field.strip().lower().replace(" ", "_") for field in header]
    names = [None if not name or name.startswith("unnamed") else name for name in names]
    return (
        names if "id" in names else ["id" if name == "id_" else name for name in names]
    )


def number(text):
    if text is None or not set(text) <= set("0123456789+-.eE "):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def parse_timestamp(text):
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
        try:
            parsed = datetime.strptime(text or "", fmt)
        except ValueError:
            continue
        if parsed.strftime(fmt) == text:
            return parsed
    return None


def discover_exports(files):
    return [
        (p, get_snapshot_year(p), decode(p, c)[1], len(c))
        for p, c in files.items()
        if get_snapshot_year(p)
    ]


def build_header_map(files):
    for path, content in files.items():
        if path.lower().endswith(".csv"):
            header, _ = parse_csv_file(path, content)
            names = normalize_column_names(header)
            for position, (field, name) in enumerate(zip(header, names), start=1):
                is_duplicate = name is not None and names.count(name) > 1
                yield path, position, field, name, name and name.replace(
                    "-", "_"
                ), is_duplicate


def validate_files(files):
    for path, content in files.items():
        if path.lower().endswith(".csv"):
            header, records = parse_csv_file(path, content)
            names = [name for name in normalize_column_names(header) if name]
            n_short_records = sum(len(record) < len(header) for record in records)
            n_long_records = sum(len(record) > len(header) for record in records)
            missing_columns = ",".join(
                name for name in schema.BASIC_COLUMNS if name not in names
            )
            is_well_formed = (
                len(set(names)) == len(names)
                and not n_long_records
                and not is_cut_off(path, content)
            )
            is_loadable = bool(header) and is_well_formed
            yield path, len(header), len(
                records
            ), n_short_records, n_long_records, missing_columns, is_loadable


def parse_raw_records(files):
    for path, content in files.items():
        if not get_snapshot_year(path):
            continue
        header, records = parse_csv_file(path, content)
        rows = [
            {
                name: text
                for name, text in zip(normalize_column_names(header), r)
                if text not in NULL_MARKERS
            }
            for r in records
        ]
        populated_columns = {name for row in rows for name in row}
        for row in rows:
            raw = {"path": path, "snapshot_year": get_snapshot_year(path)}
            raw |= {name: row.get(name) for name in schema.BASIC_COLUMNS}
            raw["id"] = (
                int(raw["id"]) if re.fullmatch("[0-9]+", raw["id"] or "") else None
            )
            is_usd = row.get("currency", "").upper() == "USD"
            for name, fallback_column in (
                ("usd_goal_real", "goal"),
                ("usd_pledged_real", "usd_pledged"),
            ):
                source_column = (
                    name
                    if name in populated_columns
                    else fallback_column if is_usd else ""
                )
                raw[name] = number(row.get(source_column))
            yield raw


def cleaned(files):
    versions_by_id = {}
    for raw in parse_raw_records(files):
        market = (raw["country"] or "").upper(), (raw["currency"] or "").upper()
        is_finished = raw["state"] in ("successful", "failed")
        if is_finished and market == ("US", "USD") and (raw["usd_goal_real"] or 0) > 0:
            raw |= {name: parse_timestamp(raw[name]) for name in schema.TIME_COLUMNS}
            raw |= {name: number(raw[name]) for name in schema.AMOUNT_COLUMNS[:4]}
            raw["usd_pledged_real"] = raw["usd_pledged_real"] or 0.0
            versions_by_id.setdefault(raw["id"], []).append(
                {c: raw[c] for c in schema.CAMPAIGN_COLUMNS}
            )

    def dedup_sort_key(row):
        return -row["snapshot_year"], [(value is None, value) for value in row.values()]

    return [min(rows, key=dedup_sort_key) for rows in versions_by_id.values()]


def fit_logistic_regression(features, targets, sample_weights=None):
    """Fit L2-regularized logistic regression using Newton's method.

    Minimize the summed log loss plus half the sum of squared coefficients (excluding the
    intercept), and return the intercept followed by the coefficients.
    """
    x = np.column_stack([np.ones(len(features)), features])
    sample_weights = np.ones(len(x)) if sample_weights is None else sample_weights
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    theta = np.zeros(x.shape[1])
    for _ in range(200):
        p = predict_probabilities(theta, features)
        gradient = x.T @ (sample_weights * (p - targets)) + penalty @ theta
        hessian = (x.T * (sample_weights * p * (1 - p))) @ x + penalty
        theta -= 0.5 * np.linalg.solve(hessian, gradient)
    assert np.abs(gradient).max() < 1e-8
    return theta


def predict_probabilities(theta, features):
    return 0.5 + 0.5 * np.tanh((theta[0] + features @ theta[1:]) / 2)


def compute_auc(targets, scores):
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    targets = np.asarray(targets)
    scores = np.asarray(scores)
    margins = scores[targets == 1][:, None] - scores[targets == 0][None, :]
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None
