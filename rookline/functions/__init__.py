"""Column -> Column helpers used across the jobs."""

from rookline.functions.columns import (
    build_url,
    country_code,
    encode_json,
    epoch_micros,
    epoch_seconds,
    file_epoch,
    is_blank,
    is_json_object,
    mode_leaf,
    parse_json,
    round_half_up,
    snapshot_time,
    strip_whitespace,
    utc_date,
    utc_day_start,
)

__all__ = [
    "build_url",
    "country_code",
    "encode_json",
    "epoch_micros",
    "epoch_seconds",
    "file_epoch",
    "is_blank",
    "is_json_object",
    "mode_leaf",
    "parse_json",
    "round_half_up",
    "snapshot_time",
    "strip_whitespace",
    "utc_date",
    "utc_day_start",
]
