"""Column expressions for snapshot file names and their storage keys in each data lake layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    floor,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from wakeline.functions.columns import ColumnOrName, as_column
from wakeline.functions.days import DAY_SECONDS, HOUR_SECONDS, day_path

# A feed writes one HHMMSSZ.json.gz file every five seconds. A slot is the file's index within the day.
SNAPSHOT_SECONDS = 5
SNAPSHOT_SUFFIX = ".json.gz"
SLOTS_PER_DAY = DAY_SECONDS // SNAPSHOT_SECONDS

_SLOT_NAME_PATTERN = r"\A([01]\d|2[0-3])[0-5]\d[0-5][05]Z\.json\.gz\z"
_BRONZE_KEY_PATTERN = r"\Abronze/((?:[^/]*/){4}[^/]*)\.json\.gz\z"
_URL_PATH_PATTERN = r"\A(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)"


def is_snapshot_name(file_name: ColumnOrName) -> Column:
    return as_column(file_name).endswith(SNAPSHOT_SUFFIX)


def slot_to_file_name(slot: ColumnOrName) -> Column:
    seconds = as_column(slot) * SNAPSHOT_SECONDS
    time_parts = floor(seconds / HOUR_SECONDS), floor(seconds / 60) % 60, seconds % 60
    return format_string("%02d%02d%02dZ" + SNAPSHOT_SUFFIX, *time_parts)


def file_name_to_slot(file_name: ColumnOrName) -> Column:
    """Invert `slot_to_file_name`. Return null unless the name is valid and on a five-second boundary."""
    hours, minutes, seconds = (
        substring(file_name, start, 2).try_cast("int") for start in (1, 3, 5)
    )
    slot = (hours * HOUR_SECONDS + minutes * 60 + seconds) / SNAPSHOT_SECONDS
    return when(as_column(file_name).rlike(_SLOT_NAME_PATTERN), slot.cast("int"))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path from a URL, dropping the scheme, host, query and fragment."""
    return regexp_extract(url, _URL_PATH_PATTERN, 1)


def last_segment(path: ColumnOrName) -> Column:
    return substring_index(path, "/", -1)


def index_url(base_url: str, feed: ColumnOrName, day: ColumnOrName) -> Column:
    """Build the URL of the archive's directory listing for a feed and day."""
    return concat_ws("/", lit(base_url.rstrip("/")), feed, day_path(day), lit(""))


def layer_key(
    layer: str, feed: ColumnOrName, day: ColumnOrName, file_name: ColumnOrName
) -> Column:
    """Build the storage key `<layer>/<feed>/YYYY/MM/DD/<file_name>`."""
    return concat_ws("/", lit(layer), feed, day_path(day), file_name)


def bronze_key(url: ColumnOrName) -> Column:
    """Build a download's bronze key from its URL path, since the bronze layer mirrors the archive."""
    return concat(lit("bronze"), url_path(url))


def silver_key(source_key: ColumnOrName) -> Column:
    """Map a bronze snapshot key to its silver Parquet key, or null if the key has the wrong depth."""
    return when(
        as_column(source_key).rlike(_BRONZE_KEY_PATTERN),
        regexp_replace(source_key, _BRONZE_KEY_PATTERN, "silver/$1.parquet"),
    )
