"""Rule-based labels: an ordered list of (condition, label); the first match wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_by_rules(rules: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """Build a CASE expression from ordered rules; ``default`` when none matches."""
    expr = None
    for condition, label in rules:
        expr = F.when(condition, F.lit(label)) if expr is None else expr.when(condition, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def sentiment_bucket(score: Column | str) -> Column:
    """Review score 1-2 negative, 3 neutral, 4-5 positive; anything else NULL."""
    s = _col(score)
    return label_by_rules(
        [
            (s.isin(1, 2), "negative"),
            (s == 3, "neutral"),
            (s.isin(4, 5), "positive"),
        ]
    )


# Delivery delay ranges in days, earliest first: (label, lowest, highest), inclusive.
DELAY_RANGES = (
    ("Early", None, -1),
    ("On time", 0, 0),
    ("1 to 3 days", 1, 3),
    ("4 to 7 days", 4, 7),
    ("More than 7 days", 8, None),
)


def delay_range(delay_days: Column | str) -> Column:
    """Label an integer day delay with the range it falls in; NULL stays NULL."""
    d = _col(delay_days)
    rules = []
    for label, low, high in DELAY_RANGES:
        if low is None:
            rules.append((d <= high, label))
        elif high is None:
            rules.append((d >= low, label))
        else:
            rules.append((d.between(low, high), label))
    return label_by_rules(rules)


# Seller tier thresholds, applied to rounded score and on-time rate.
TOP_MIN_SCORE = 4.5
TOP_MIN_RATE = 0.9
AT_RISK_BELOW_SCORE = 3.5
AT_RISK_BELOW_RATE = 0.7


def seller_tier(
    score: Column | str,
    on_time_rate: Column | str,
    top_min_score: float = TOP_MIN_SCORE,
    top_min_rate: float = TOP_MIN_RATE,
    at_risk_below_score: float = AT_RISK_BELOW_SCORE,
    at_risk_below_rate: float = AT_RISK_BELOW_RATE,
) -> Column:
    """'top', 'at risk' or 'regular'; a NULL comparison never matches."""
    s, r = _col(score), _col(on_time_rate)
    return label_by_rules(
        [
            ((s >= top_min_score) & (r >= top_min_rate), "top"),
            ((s < at_risk_below_score) | (r < at_risk_below_rate), "at risk"),
        ],
        default="regular",
    )


def late_flag(delay_days: Column | str) -> Column:
    """True when the delay is above 0 days; false otherwise, also when unknown."""
    return F.coalesce(_col(delay_days) > 0, F.lit(False))


def has_comment(message: Column | str) -> Column:
    """True for any non-NULL message, even an empty or blank one."""
    return _col(message).isNotNull()


def bracketed_set(values: Column | str) -> Column:
    """A set of texts, sorted ascending, written as ``[a, b]`` (``[]`` when empty)."""
    return F.array_sort(_col(values)).cast("string")


def segment_code(*parts: Column | str) -> Column:
    """Group numbers joined by '-', for example '1-4-4'."""
    return F.concat_ws("-", *[_col(p) for p in parts])
