"""Rule-driven classifiers: device to channel, device to device type, and brackets.

The rules are small declared tables, turned into a ``CASE WHEN`` chain so that
classification runs in generated code, with no lookup join and no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device code (application) to digital channel.
CHANNEL_RULES: dict[str, str] = {"WEB": "Web", "ANDROID": "App", "IOS": "App", "USSD": "USSD"}
OTHER_CHANNEL = "Other"
# Counted channels, in tie-break order for the preferred channel.
COUNTED_CHANNELS: tuple[str, ...] = ("Web", "App", "USSD")

# Device code to device type.
DEVICE_TYPE_RULES: dict[str, str] = {
    "WEB": "Browser",
    "ANDROID": "Android",
    "IOS": "iOS",
    "USSD": "Feature phone",
}
OTHER_DEVICE_TYPE = "Other"

# Inactivity brackets: upper bounds (exclusive) in days and their labels.
INACTIVE_SENTINEL = 9999999999.0
INACTIVITY_EDGES: tuple[float, ...] = (31, 91, 181, 366)
INACTIVITY_LABELS: tuple[str, ...] = ("0-30", "31-90", "91-180", "181-365", "366+")

# Age brackets: upper bounds (exclusive) in years and their labels.
AGE_EDGES: tuple[float, ...] = (18, 26, 36, 46, 61)
AGE_LABELS: tuple[str, ...] = ("0-17", "18-25", "26-35", "36-45", "46-60", "61+")

UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(c: Column | str, rules: dict[str, str], default: str) -> Column:
    """Exact-match lookup of a code in a small rule table, ``default`` otherwise."""
    x = _col(c)
    expr = None
    for code, label in rules.items():
        expr = F.when(x == code, label) if expr is None else expr.when(x == code, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def channel_of(device: Column | str, rules: dict[str, str] | None = None) -> Column:
    return lookup(device, rules or CHANNEL_RULES, OTHER_CHANNEL)


def device_type(device: Column | str, rules: dict[str, str] | None = None) -> Column:
    return lookup(device, rules or DEVICE_TYPE_RULES, OTHER_DEVICE_TYPE)


def bracket(x: Column | str, edges: Sequence[float], labels: Sequence[str], null_label: str = UNKNOWN) -> Column:
    """Bucket a number: below ``edges[i]`` gives ``labels[i]``; the last label takes the rest."""
    if len(labels) != len(edges) + 1:
        raise ValueError("brackets need one label more than edges")
    v = _col(x)
    expr = F.when(v.isNull(), null_label)
    for edge, label in zip(edges, labels):
        expr = expr.when(v < edge, label)
    return expr.otherwise(labels[-1])


def inactivity_bracket(period: Column | str) -> Column:
    """Bracket of an inactive period; the logged-in sentinel is ``Active``."""
    v = _col(period)
    return F.when(v == INACTIVE_SENTINEL, "Active").otherwise(bracket(v, INACTIVITY_EDGES, INACTIVITY_LABELS))


def age_bracket(age: Column | str) -> Column:
    return bracket(age, AGE_EDGES, AGE_LABELS)


def customer_segment(customer_type: Column | str) -> Column:
    """Customer type 0 is ``Retail``, any other code ``Entity``, NULL stays NULL."""
    t = _col(customer_type)
    return F.when(t.isNull(), F.lit(None).cast("string")).when(t == 0, "Retail").otherwise("Entity")


def preferred_of(counts: dict[str, Column]) -> Column:
    """Label whose count is largest; ties go to the first label in ``counts`` order."""
    names = list(counts)
    best = F.greatest(*counts.values())
    expr = None
    for name in names:
        cond = counts[name] == best
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(names[0])
