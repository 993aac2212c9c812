"""Helpers for parsing numbers and timestamps, checking string lengths and aggregating values."""

import math
import re
from datetime import date, datetime
from fractions import Fraction


def is_integer(text):
    return re.fullmatch(r"[+-]?[0-9]+", text.strip()) is not None


def is_decimal(text):
    return bool(
        re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip())
    )


def parse_integer(text, bits=32):
    if text is None or not is_integer(text):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def decimal(text):
    if text is None or not is_decimal(text):
        return None
    return float(text) if math.isfinite(float(text)) else None


def is_finite(number):
    return number is not None and math.isfinite(number)


def _parse_temporal(target_type, pattern, text, group_order):
    match = re.fullmatch(pattern, text, re.ASCII) if isinstance(text, str) else None
    try:
        return match and target_type(*(int(match[group]) for group in group_order))
    except ValueError:
        return None


def parse_day_first_timestamp(text):
    return _parse_temporal(
        datetime, r"(\d\d?)-(\d\d?)-(\d{4}) (\d\d?):(\d\d?)", text, (3, 2, 1, 4, 5)
    )


def parse_iso_date(text):
    return _parse_temporal(date, r"(\d{4})-(\d\d?)-(\d\d?)", text, (1, 2, 3))


def parse_iso_timestamp(text):
    datetime_text, separator, fraction = (
        text.partition(".") if isinstance(text, str) else (None, "", "")
    )
    pattern = r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)"
    timestamp = _parse_temporal(datetime, pattern, datetime_text, range(1, 7))
    if timestamp is None or (separator and not fraction.isdigit()):
        return None
    return timestamp.replace(microsecond=int(fraction[:6].ljust(6, "0")))


def too_long(text, max_length):
    return text is not None and len(text.rstrip(" ")) > max_length


def truncate(text, max_length):
    return text and text[:max_length]


def mean(numbers):
    numbers = list(numbers)
    return math.fsum(numbers) / len(numbers) if numbers else None


def quantile(numbers, prob):
    ordered = sorted(numbers)
    pos = (len(ordered) - 1) * Fraction(str(prob))
    lower = Fraction(ordered[math.floor(pos)])
    upper = Fraction(ordered[math.ceil(pos)])
    return float(lower + (upper - lower) * (pos % 1))


def group_by(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def sort_by_download_order(documents):
    return sorted(documents, key=lambda doc: (doc["fetched_at"], doc["doc_id"]))
