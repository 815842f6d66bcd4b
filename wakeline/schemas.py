"""Explicit schema definitions. The library never uses schema inference.

Columns named `ts`, `now` and `timestamp` hold epoch seconds, and all days are UTC days.
"""

# The last known position, included in a record that has no current position.
LAST_POSITION_FIELDS = {
    "lat": "number",
    "lon": "number",
    "nic": "unreliable integer",
    "rc": "integer",
    "seen_pos": "number",
}

# Every documented key of an aircraft record in a snapshot, grouped by JSON value type.
_RECORD_KEYS_BY_TYPE = {
    "string": "hex type flight r t squawk emergency category sil_type",
    "number or string": "alt_baro gs",
    "number": """timestamp lat lon seen seen_pos rssi alt_geom ias tas mach track track_rate roll
        mag_heading true_heading baro_rate geom_rate nav_qnh nav_altitude_mcp nav_altitude_fms
        nav_heading wd ws oat tat rr_lat rr_lon gpsOkBefore""",
    "integer": "dbFlags rc version nic_baro nac_p nac_v sil gva sda messages alert spi",
    "unreliable integer": "nic",
    "string array": "nav_modes mlat tisb",
    "object": "acas_ra",
}
RECORD_FIELDS = {
    **{
        key: json_type
        for json_type, keys in _RECORD_KEYS_BY_TYPE.items()
        for key in keys.split()
    },
    "lastPosition": LAST_POSITION_FIELDS,
}

# Airframe attributes: maps each column name to its key in a registry line.
REGISTRY_ATTRIBUTES = {
    "registration": "reg",
    "type": "icaotype",
    "manufacturer": "manufacturer",
    "model": "model",
    "ownop": "ownop",
    "owner": "owner",
}

# One raw row per aircraft per snapshot of a live feed. Rows with the same obs_id are duplicates.
OBSERVATIONS = """
    obs_id bigint, feed string, batch_day date, received_at timestamp, ts double,
    hex string, type string, flight string, r string, t string, db_flags bigint,
    alt_baro string, alt_geom double, gs string, track double, baro_rate double,
    squawk string, emergency string, category string, nav_modes array<string>,
    lat double, lon double, nic bigint, seen_pos double, seen double, rssi double,
    last_position struct<lat: double, lon: double, nic: bigint, rc: bigint, seen_pos: double>,
    acas_ra string
"""

# Snapshot files (decoded text, archive responses and landed files), archive index pages and lake object listings.
RAW_SNAPSHOTS = "file_path string, feed string, batch_day date, file_name string, stored_at timestamp, body string"
SOURCE_FILES = "url string, feed string, batch_day date, file_name string, status int, content binary"
LANDED_FILES = "url string, feed string, batch_day date, file_name string, stored_at timestamp, size_bytes bigint, content binary"
INDEX_PAGES = "page_url string, feed string, batch_day date, html string"
LAKE_OBJECTS = "object_key string, size_bytes bigint, modified_at timestamp"

# Registry dumps before and after parsing, and downloads of the fuel-rate document.
REGISTRY_LINES = "line_id bigint, dump_day date, line string"
REGISTRY_HISTORY = """
    entry_id bigint, dump_day date, icao string, registration string, type string,
    manufacturer string, model string, ownop string, owner string
"""
FUEL_DOCUMENTS = "doc_day date, body string"

# Serving tables.
AIRCRAFT = "icao string, registration string, type string, owner string, manufacturer string, model string"
POSITIONS = "id string, icao string, ts double, lat double, lon double, altitude_baro double, ground_speed double"
STATISTICS = "icao string, max_altitude_baro double, max_ground_speed double, had_emergency boolean"
DAILY_COUNTS = "icao string, batch_day date, n_records bigint"
FUEL_RATES = (
    "aircraft_type string, name string, galph double, category string, source string"
)

# API requests for batch processing.
API_REQUESTS = """
    request_id bigint, asked_at timestamp, endpoint string, icao string, day_text string,
    num_results int, page int
"""
