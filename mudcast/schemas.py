"""Schemas of the input tables and of the intermediate tables passed between pipeline stages."""

from mudcast.defaults import FEATURES

# Average wind speed in mph; rain and snow in inches; average, maximum and minimum temperature in degrees Fahrenheit.
MEASURES = ("awnd", "prcp", "snow", "tavg", "tmax", "tmin")

FEATURE_FIELDS = ", ".join(f"{name} double" for name in FEATURES)

# A split routes a row to yes_node if its value of features[feature] is below the threshold, otherwise to no_node.
# A leaf adds its value to the log-odds. Node 0 is the root of each tree; cover is the total weight reaching a node.
NODE_TYPE = (
    "struct<tree int, node int, feature int, threshold double, yes_node int, no_node int,"
    " leaf double, gain double, cover double>"
)
MODEL_FIELDS = f"features array<string>, base_margin double, nodes array<{NODE_TYPE}>"

SETTING_TYPE = "struct<trees int, depth int, min_child_weight double, learning_rate double, l2 double, l1 double>"
FITTED_MODEL_FIELDS = f"{MODEL_FIELDS}, setting {SETTING_TYPE}"

_MEASURE_FIELDS = ", ".join(f"{name} double" for name in MEASURES)
_REQUEST_FIELDS = (
    "reply_id bigint, trail string, latitude double, longitude double, run_date date"
)

SCHEMAS = {
    "trail_locations": "trail string, latitude double, longitude double, station string",
    "status_updates": "update_id bigint, posted string, trail string, status string, note string",
    "station_days": f"station string, station_name string, obs_date date, {_MEASURE_FIELDS}",
    "station_files": "file_id bigint, received_at timestamp_ntz, body string",
    "forecast_replies": f"{_REQUEST_FIELDS}, fetched_at timestamp_ntz, payload string",
    "summary_replies": f"{_REQUEST_FIELDS}, asked_date date, fetched_at timestamp_ntz, payload string",
    "prediction_log": "trail string, forecast_date string, chance double, run_ts timestamp_ntz",
    "trail_models": f"trail string, {MODEL_FIELDS}",
}

# Non-nullable columns of each input table.
_REQUEST_COLUMNS = (
    "reply_id",
    "trail",
    "latitude",
    "longitude",
    "run_date",
    "fetched_at",
)
NON_NULL_COLUMNS = {
    "trail_locations": ("trail",),
    "status_updates": ("update_id",),
    "station_days": ("station", "station_name", "obs_date"),
    "station_files": ("file_id", "received_at", "body"),
    "forecast_replies": _REQUEST_COLUMNS,
    "summary_replies": (*_REQUEST_COLUMNS, "asked_date"),
    "prediction_log": ("trail", "run_ts"),
    "trail_models": ("trail", "features", "base_margin", "nodes"),
}
