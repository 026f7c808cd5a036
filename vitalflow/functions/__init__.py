"""Column expressions shared by the operators (time, JSON, MAC and age helpers)."""

from vitalflow.functions.ages import AGE_GROUP_LABELS, age_group, age_years, parse_us_date
from vitalflow.functions.json import is_json_object, parse_json
from vitalflow.functions.mac import mask_mac
from vitalflow.functions.time import (
    epoch_seconds_to_timestamp,
    epoch_text_to_seconds,
    epoch_text_to_timestamp,
    utc_date,
    utc_date_of_seconds,
    week_part,
    whole_seconds,
)

__all__ = [
    "AGE_GROUP_LABELS",
    "age_group",
    "age_years",
    "epoch_seconds_to_timestamp",
    "epoch_text_to_seconds",
    "epoch_text_to_timestamp",
    "is_json_object",
    "mask_mac",
    "parse_json",
    "parse_us_date",
    "utc_date",
    "utc_date_of_seconds",
    "week_part",
    "whole_seconds",
]
