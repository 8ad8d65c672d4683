"""Column expressions shared by every job; all run inside whole-stage codegen."""

from ridelake.functions.columns import (
    EARTH_RADIUS_M,
    array_of_objects,
    capture_time,
    haversine_m,
    is_valid_capture_time,
    label_to_timestamp,
    line_code,
    nfc,
    normal_stop_name,
    request_url,
    run_date,
    snapshot_label,
    split_uri,
    encode_json,
    utc_date,
    utc_hour,
    valid_coordinates,
    json_kind,
)

__all__ = [
    "EARTH_RADIUS_M",
    "array_of_objects",
    "capture_time",
    "haversine_m",
    "is_valid_capture_time",
    "label_to_timestamp",
    "line_code",
    "nfc",
    "normal_stop_name",
    "request_url",
    "run_date",
    "snapshot_label",
    "split_uri",
    "encode_json",
    "utc_date",
    "utc_hour",
    "valid_coordinates",
    "json_kind",
]
