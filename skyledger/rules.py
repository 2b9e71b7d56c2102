"""Threshold rules that define the extreme values for each datatype."""

import json
from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A value is extreme if it is strictly greater than ``above`` or strictly less than ``below``."""

    above: float | None = None
    below: float | None = None


Rules = Mapping[str, Rule]

# Default thresholds, in degrees Celsius and millimetres.
DEFAULT_RULES: Rules = {
    "TMAX": Rule(above=35.0),
    "TMIN": Rule(below=-20.0),
    "PRCP": Rule(above=25.0),
    "SNOW": Rule(above=25.0),
    "SNWD": Rule(above=50.0),
}

# Thresholds for official weather warnings, in degrees Celsius, millimetres and m/s.
WARNING_RULES: Rules = {
    "TMAX": Rule(above=37.8),
    "TMIN": Rule(below=-37.2),
    "PRCP": Rule(above=25.0),
    "SNOW": Rule(above=152.4),
    "SNWD": Rule(above=152.4),
    "AWND": Rule(above=17.9),
    "WSF2": Rule(above=25.9),
}

# Default thresholds in imperial units, as (datatype, threshold, unit) tuples.
DEFAULT_THRESHOLD_SHEET = (
    ("TMAX", 95.0, "F"),
    ("TMIN", -20.0, "F"),
    ("PRCP", 1.0, "inches"),
    ("SNOW", 4.0, "inches"),
    ("SNWD", 6.0, "inches"),
    ("AWND", 25.0, "mph"),
    ("WSF2", 35.0, "mph"),
)


def rules_from_json(text: str) -> Rules:
    """Parse rules from JSON such as ``{"TMAX": {"above": 35}, "TMIN": {"below": -20}}``."""
    rules = {}
    for datatype, bounds in json.loads(text).items():
        if not isinstance(bounds, dict) or not set(bounds) <= {"above", "below"}:
            raise ValueError(
                f"the rule for {datatype} must be an object with the keys 'above' or 'below'"
            )
        rules[datatype] = Rule(
            **{
                direction: float(bound)
                for direction, bound in bounds.items()
                if bound is not None
            }
        )
    return rules
