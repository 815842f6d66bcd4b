"""Compare file-parsing and graph queries with plain Python reference implementations over the same tables."""

import math
import re
from collections import Counter
from hashlib import md5
from itertools import pairwise, product
from operator import itemgetter
from urllib.parse import urlsplit

import pytest

from tests import by_hand
from tests.by_hand import (
    documents,
    group_by_key,
    number,
    numeric,
    get_record_time,
    get_records,
    text,
)
from tests.support import assert_rows, read_table_rows
from wakeline import Dataset, schemas
from wakeline.functions.numbers import to_number
from wakeline.queries.catalog import QUERIES

REGISTRY_KEYS = ["reg", "icaotype", "manufacturer", "model", "ownop", "owner"]
REQUEST_SCHEMA = "url string, feed string, batch_day date, file_name string"
STATISTICS_SCHEMA = (
    "max_altitude_baro double, max_ground_speed double, had_emergency boolean"
)


@pytest.fixture
def table(data_dir):
    return lambda name, *sort_keys: sorted(
        read_table_rows(data_dir, name), key=lambda row: [row[key] for key in sort_keys]
    )


@pytest.fixture
def run(spark, data_dir):
    def run_query(name, schema):
        result = QUERIES[name](spark, data_dir)
        assert ", ".join(" ".join(column) for column in result.dtypes) == " ".join(
            schema.split()
        )
        return result

    return run_query


def iter_timestamped_records(table):
    for file, document in documents(
        table("raw_snapshots", "batch_day", "file_name", "feed")
    ):
        if (now := number(document, "now")) is not None:
            yield from (
                (file, now, record)
                for record in get_records(document)
                if text(record, "hex") is not None
            )


def positions_by_id(files):
    positions = {}
    for file, document in documents(files):
        for record in get_records(document):
            icao = text(record, "hex")
            ts = get_record_time(record, document)
            if icao is not None and ts is not None:
                positions[f"{icao}_{ts!r}"] = (
                    file,
                    (icao, ts, number(record, "lat"), number(record, "lon")),
                )
    return positions


def get_linked_files(table, *sort_keys):
    linked_urls = {
        url for page in table("index_pages") for _, url in by_hand.extract_links(page)
    }
    return [
        file for file in table("source_files", *sort_keys) if file["url"] in linked_urls
    ]


def get_listed_files(table):
    files = {}
    for page in table("index_pages", "page_url"):
        for _, url in by_hand.extract_links(page):
            files.setdefault(
                url, (url, page["feed"], page["batch_day"], by_hand.file_name(url))
            )
    return files.values()


def registry_lines(table):
    return [
        (row, *by_hand.parse_registry_line(row["line"]))
        for row in table("registry_lines", "dump_day", "line_id")
    ]


def get_ground_reports(table):
    rows = {row["obs_id"]: row for row in table("observations")}.values()
    return [
        row
        for row in rows
        if row["hex"] is not None
        and row["alt_baro"] == "ground"
        and by_hand.has_valid_coordinates(row)
    ]


def get_flights(table):
    reports = [row for row in get_ground_reports(table) if row["ts"] is not None]
    reports.sort(key=itemgetter("hex", "ts", "obs_id"))
    legs = [
        (a, b)
        for a, b in pairwise(reports)
        if a["hex"] == b["hex"] and 300 <= b["ts"] - a["ts"] <= 86_400
    ]
    cells = [
        tuple((math.floor(4 * row["lat"]), math.floor(4 * row["lon"])) for row in leg)
        for leg in legs
    ]
    return [
        (origin, destination) for origin, destination in cells if origin != destination
    ]


def test_prepare_day_csv(run, table):
    groups = group_by_key(
        ((file["batch_day"], r["hex"]), r)
        for file, _, r in iter_timestamped_records(table)
        if r["hex"]
    )
    assert_rows(
        run(
            "prepare_day_csv",
            f"batch_day date, icao string, n_identities bigint, n_positions bigint, {STATISTICS_SCHEMA}",
        ),
        [
            (
                *key,
                len({(text(r, "r"), text(r, "t")) for r in records}),
                len(records),
                *by_hand.compute_statistics(records),
            )
            for key, records in groups.items()
        ],
    )


def test_download_prepare_and_serve(run, table):
    name_pattern = re.compile(r"([01]\d|2[0-3])[0-5]\d[0-5][05]Z\.json\.gz")
    tracks = group_by_key(
        (record["hex"], {**record, "now": now})
        for _, document in documents(
            file
            for file in table("source_files")
            if name_pattern.fullmatch(file["file_name"])
        )
        if (now := number(document, "now")) is not None
        for record in get_records(document)
        if text(record, "hex")
    )

    def paginate(entries, request, default_size):
        size = (
            default_size if request["num_results"] is None else request["num_results"]
        )
        page = request["page"] or 0
        sorted_entries = sorted(
            entries, key=lambda entry: [(value is None, value) for value in entry]
        )
        return (
            list(enumerate(sorted_entries))[page * size : (page + 1) * size]
            if min(size, page) >= 0
            else []
        )

    identities = {
        (icao, text(r, "r"), text(r, "t"), *[None] * 6)
        for icao, rs in tracks.items()
        for r in rs
    }
    expected = []
    for request in table("api_requests"):
        icao, endpoint, records = (
            request["icao"],
            request["endpoint"],
            tracks.get(request["icao"], []),
        )
        positions = [
            (
                icao,
                None,
                None,
                r["now"],
                number(r, "lat"),
                number(r, "lon"),
                None,
                None,
                None,
            )
            for r in records
        ]
        responses = {
            "list": paginate(identities, request, 100) if endpoint == "list" else [],
            "positions": paginate(positions, request, 1_000),
            "stats": (
                [(0, (icao, *[None] * 5, *by_hand.compute_statistics(records)))]
                if records
                else []
            ),
        }
        expected += [
            (request["request_id"], row_no, endpoint, *entry)
            for row_no, entry in responses.get(endpoint, [])
        ]
    schema = f"""request_id bigint, row_no bigint, endpoint string, icao string, registration string, type string,
        ts double, lat double, lon double, {STATISTICS_SCHEMA}"""
    assert_rows(run("download_prepare_answer", schema), expected)


def test_refresh_serving_tables(run, table):
    groups = group_by_key(
        (r["hex"], {**r, "now": now})
        for _, now, r in iter_timestamped_records(table)
        if r["hex"]
    )
    schema = f"icao string, registration string, type string, n_positions bigint, {STATISTICS_SCHEMA}"
    assert_rows(
        run("refresh_serving_tables", schema),
        [
            (
                icao,
                text(rs[0], "r"),
                text(rs[0], "t"),
                len({r["now"] for r in rs}),
                *by_hand.compute_statistics(rs),
            )
            for icao, rs in groups.items()
        ],
    )


def test_raw_to_co2(run, table):
    records = [
        (file["file_path"], now, record)
        for file, now, record in iter_timestamped_records(table)
        if now
    ]
    records.sort(key=itemgetter(1, 0))
    types = {record["hex"]: text(record, "t") for _, _, record in reversed(records)}
    rates = by_hand.fuel_rates(table("fuel_documents"))
    expected = []
    for (icao, day), times in group_by_key(
        ((r["hex"], by_hand.utc_day(now)), now) for _, now, r in records
    ).items():
        hours = round(len(set(times)) * 5 / 3600, 2)
        galph = rates[types[icao]][2] if types[icao] and types[icao] in rates else 0
        co2 = (
            round(hours * galph * 3.04 * 3.15 / 907.185, 2)
            if hours > 0 and galph > 0
            else None
        )
        expected.append((icao, day, types[icao], hours, co2))
    assert_rows(
        run(
            "raw_to_co2",
            "icao string, event_day date, type string, hours_flown double, co2 double",
        ),
        expected,
    )


def test_load_positions(run, table):
    stored_keys = {row["object_key"] for row in table("lake_objects")}
    files = [
        file
        for file in get_linked_files(table, "url")
        if "bronze" + urlsplit(file["url"]).path not in stored_keys
    ]
    expected = {row["id"]: tuple(row.values()) for row in table("stored_positions")}
    for key, (_, values) in positions_by_id(files).items():
        expected[key] = (key, *values, *expected.get(key, (None, None))[-2:])
    schema = "id string, icao string, ts double, lat double, lon double, altitude_baro double, ground_speed double"
    assert_rows(run("load_positions", schema), expected.values())


def test_ingest_new_snapshots(run, table):
    positions = positions_by_id(table("raw_snapshots", "file_path"))
    assert_rows(
        run(
            "ingest_new_snapshots",
            "id string, icao string, ts double, lat double, lon double, file_path string",
        ),
        [
            (key, *values, file["file_path"])
            for key, (file, values) in positions.items()
        ],
    )


def test_build_daily_gold(run, table):
    daily_records = group_by_key(
        ((record["hex"], file["batch_day"]), record)
        for file, document in documents(
            get_linked_files(table, "batch_day", "file_name", "feed")
        )
        for record in by_hand.get(document, "aircraft", list) or ()
        if text(record, "hex") is not None
    )
    identities = {
        icao: (text(records[0], "r"), text(records[0], "t"))
        for (icao, _), records in daily_records.items()
    }
    owners = {row["icao"]: row["owner"] for row in table("aircraft")}
    schema = "icao string, batch_day date, n_records bigint, registration string, type string, owner string"
    assert_rows(
        run("build_daily_gold", schema),
        [
            (icao, day, len(records), *identities[icao], owners.get(icao))
            for (icao, day), records in daily_records.items()
        ],
    )


def test_bronze_to_silver(run, table):
    expected = []
    for file, document in documents(table("source_files")):
        for pos, (r, time) in enumerate(
            zip(
                get_records(document),
                by_hand.get_timestamps_with_source(document),
                strict=True,
            )
        ):
            values = [
                text(r, "type"),
                text(r, "t"),
                numeric(r, "alt_baro"),
                numeric(r, "gs"),
                number(r, "lat"),
            ]
            values += [
                number(r, "lon"),
                by_hand.get(r, "nic", int),
                by_hand.get(r, "nav_modes", list),
            ]
            values += [number(by_hand.get(r, "lastPosition", dict), "lat")]
            expected.append(
                (file["url"], pos, file["batch_day"], text(r, "hex"), *time, *values)
            )
    schema = """url string, pos int, batch_day date, icao string, ts double, ts_source string, source_type string,
        aircraft_type string, alt_baro double, gs double, lat double, lon double, nic bigint,
        nav_modes array<string>, last_lat double"""
    assert_rows(run("bronze_to_silver", schema), expected)


def test_load_observations(spark, data_dir, table):
    string_columns = ["hex", "type", "r", "t", "emergency"]
    numeric_columns = ["lat", "lon", "track", "seen_pos"]
    expected = [
        (
            file["feed"],
            file["batch_day"],
            get_record_time(r, document),
            by_hand.get(r, "dbFlags", int),
            numeric(r, "gs"),
        )
        + (
            *(text(r, key) for key in string_columns),
            *(number(r, key) for key in numeric_columns),
        )
        for file, document in documents(
            table("raw_snapshots", "batch_day", "file_name", "feed", "file_path")
        )
        for r in get_records(document)
    ]
    result = QUERIES["load_observations"](spark, data_dir)
    assert result.dtypes == Dataset(spark, data_dir).table("observations").dtypes
    assert result.dropna(subset="received_at").select(
        "obs_id"
    ).distinct().count() == len(expected)
    compared_columns = [
        "feed",
        "batch_day",
        "ts",
        "db_flags",
        to_number("gs"),
        *string_columns,
        *numeric_columns,
    ]
    assert result.orderBy("obs_id").select(*compared_columns).collect() == expected


def test_duplicate_snapshots(run, table):
    originals, expected = {}, []
    for file in table("raw_snapshots", "file_path"):
        document, n_records = by_hand.parse_document(file), by_hand.verdict(file)[1]
        if n_records is not None and (now := number(document, "now")):
            snapshot_key = (file["feed"], file["batch_day"], now)
            path = file["file_path"]
            positions = [
                (text(r, "hex"), number(r, "lat"), number(r, "lon"))
                for r in get_records(document) or []
            ]
            original_path, original_positions = originals.setdefault(
                snapshot_key, (path, positions)
            )
            if original_path != path:
                expected.append(
                    (
                        path,
                        *snapshot_key,
                        n_records,
                        original_path,
                        positions == original_positions,
                    )
                )
    schema = """file_path string, feed string, batch_day date, now double, n_records bigint, original string,
        is_copy boolean"""
    assert_rows(run("repeated_snapshots", schema), expected)


def test_snapshot_file_audit(run, table):
    assert_rows(
        run(
            "snapshot_file_audit",
            "url string, gzipped boolean, verdict string, n_records bigint",
        ),
        [
            (file["url"], by_hand.is_gzip(file["content"]), *by_hand.verdict(file))
            for file in table("source_files")
        ],
    )


def test_snapshot_centroid(run, table):
    expected = []
    for file, document in documents(table("raw_snapshots")):
        if isinstance(document, dict):
            records = document["aircraft"]
            axes = [
                [v for record in records if (v := number(record, axis)) is not None]
                for axis in ("lat", "lon")
            ]
            centroid = [
                sum(values) / len(values) if all(axes) else 0.0 for values in axes
            ]
            expected.append(
                (file["file_path"], number(document, "now"), len(records), *centroid)
            )
    schema = "file_path string, ts double, n_records bigint, center_lat double, center_lon double"
    assert_rows(run("snapshot_centroid", schema), expected)


def test_snapshot_field_drift(run, table):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    records = [
        (file["batch_day"], record)
        for file, document in documents(table("raw_snapshots"))
        for record in get_records(document)
        if isinstance(record, dict)
    ]
    totals = Counter(day for day, _ in records)
    counts = Counter(
        (day, key, json_types.get(type(value), "null"))
        for day, r in records
        for key, value in r.items()
    )
    days = group_by_key((key[1:], key[0]) for key in counts)
    schema = "batch_day date, field string, kind string, n_records bigint, share double, first_day date"
    assert_rows(
        run("snapshot_field_drift", schema),
        [
            (*key, n, n / totals[key[0]], min(days[key[1:]]))
            for key, n in counts.items()
        ],
    )


def test_index_links(run, table):
    assert_rows(
        run(
            "index_links",
            "page_url string, link_no int, href string, url string, file_name string",
        ),
        [
            (page["page_url"], link_no, href, url, by_hand.file_name(url))
            for page in table("index_pages")
            for link_no, (href, url) in enumerate(by_hand.extract_links(page))
        ],
    )


def test_pending_downloads(run, table):
    stored_keys = {row["object_key"] for row in table("lake_objects")}
    expected = []
    for page in table("index_pages"):
        feed, day = page["feed"], page["batch_day"]
        names = list(
            dict.fromkeys(
                by_hand.file_name(url) for _, url in by_hand.extract_links(page)
            )
        )
        for policy, candidates in (
            ("cap_first", sorted(names)[:100]),
            ("cap_last", names),
        ):
            queue = [
                name
                for name in candidates
                if f"bronze/{feed}/{day:%Y/%m/%d}/{name}" not in stored_keys
            ][:100]
            expected += [
                (feed, day, policy, name, queue_no)
                for queue_no, name in enumerate(queue, 1)
            ]
    schema = (
        "feed string, batch_day date, policy string, file_name string, queue_no int"
    )
    assert_rows(run("pending_downloads", schema), expected)


def test_load_registry(run, table):
    expected = {row["icao"]: tuple(row.values()) for row in table("aircraft")}
    for _, error, icao, entry in registry_lines(table):
        if not error:
            preserved_values = expected.get(icao, (None,) * 3)[-3:]
            expected[icao] = (
                icao,
                entry.get("reg") or "",
                entry.get("icaotype") or "",
                *preserved_values,
            )
    schema = "icao string, registration string, type string, owner string, manufacturer string, model string"
    assert_rows(run("load_registry", schema), expected.values())


def test_registry_line_audit(run, table):
    lines = registry_lines(table)
    latest_line_ids = {
        (row["dump_day"], icao): row["line_id"]
        for row, error, icao, _ in lines
        if not error
    }
    assert_rows(
        run(
            "registry_line_audit",
            "line_id bigint, dump_day date, reason string, line string",
        ),
        [
            (row["line_id"], row["dump_day"], error or "superseded", row["line"])
            for row, error, icao, _ in lines
            if latest_line_ids.get((row["dump_day"], icao)) != row["line_id"]
        ],
    )


def test_stream_registry_updates(run, table):
    expected = {
        icao.lower(): (
            row["dump_day"],
            row["line_id"],
            *(entry.get(key) or None for key in REGISTRY_KEYS),
        )
        for row, error, icao, entry in registry_lines(table)
        if not error
    }
    schema = """icao string, dump_day date, line_id bigint, registration string, type string,
        manufacturer string, model string, ownop string, owner string"""
    assert_rows(
        run("stream_registry_updates", schema),
        [(icao, *values) for icao, values in expected.items()],
    )


def test_load_fuel_rates(run, table):
    stored_rates = {
        row["aircraft_type"]: tuple(row.values()) for row in table("fuel_rates")
    }
    assert_rows(
        run(
            "load_fuel_rates",
            "aircraft_type string, name string, galph double, category string, source string",
        ),
        (stored_rates | by_hand.fuel_rates(table("fuel_documents"))).values(),
    )


def test_stream_dedup_positions(run, table):
    candidates = {
        (
            f"{row['hex']}_{row['ts']!r}",
            *itemgetter("hex", "ts", "obs_id", "feed", "lat", "lon")(row),
        )
        for row in table("observations")
        if row["hex"] is not None and row["ts"] is not None
    }
    schema = "id string, icao string, ts double, obs_id bigint, feed string, lat double, lon double"
    actual = run("stream_dedup_positions", schema).collect()
    assert set(map(tuple, actual)) <= candidates
    assert sorted(row.id for row in actual) == sorted(
        {candidate[0] for candidate in candidates}
    )


def test_discover_airfields(run, table):
    def wrap_longitude(cell_lat, cell_lon):
        return cell_lat, (cell_lon + 18_000) % 36_000 - 18_000

    def get_adjacent_cells(cell):
        offsets = product((-1, 0, 1), repeat=2)
        return {
            wrap_longitude(cell[0] + d_lat, cell[1] + d_lon) for d_lat, d_lon in offsets
        } & cells.keys()

    cells = group_by_key(
        (
            wrap_longitude(math.floor(row["lat"] * 100), math.floor(row["lon"] * 100)),
            row["hex"],
        )
        for row in get_ground_reports(table)
    )
    clusters = {
        cluster: [icao for cell in cluster for icao in cells[cell]]
        for cluster in by_hand.find_connected_components(cells, get_adjacent_cells)
    }
    assert_rows(
        run(
            "discover_airfields",
            "cell_lat int, cell_lon int, n_cells bigint, n_reports bigint, n_aircraft bigint",
        ),
        [
            (*min(cluster), len(cluster), len(icaos), len(set(icaos)))
            for cluster, icaos in clusters.items()
        ],
    )


def test_airfield_rank(run, table):
    edges = get_flights(table)
    schema = "cell_lat int, cell_lon int, n_departures bigint, n_arrivals bigint, score double"
    rows_by_cell = {row[:2]: row for row in run("airfield_rank", schema).collect()}
    assert {cell: row.score for cell, row in rows_by_cell.items()} == pytest.approx(
        by_hand.page_rank(edges), rel=1e-6
    )
    departures, arrivals = map(Counter, zip(*edges, strict=True))
    assert all(
        (row.n_departures, row.n_arrivals) == (departures[cell], arrivals[cell])
        for cell, row in rows_by_cell.items()
    )


def test_route_hops(run, table):
    edges = get_flights(table)
    destinations = group_by_key(edges)
    hub = min(destinations, key=lambda cell: (-len(destinations[cell]), cell))
    hops = by_hand.compute_hop_counts(hub, destinations.__getitem__)
    assert_rows(
        run("route_hops", "cell_lat int, cell_lon int, hops int"),
        [(*cell, hops.get(cell)) for cell in {cell for edge in edges for cell in edge}],
    )


def test_simplify_tracks(run, table):
    rows = [
        row
        for row in table("observations", "obs_id")
        if None not in (row["hex"], row["ts"])
    ]
    points = {
        (row["feed"], row["hex"], row["ts"]): row
        for row in rows
        if by_hand.has_valid_coordinates(row)
    }
    tracks = group_by_key(
        ((feed, icao, by_hand.utc_day(ts)), row)
        for (feed, icao, ts), row in sorted(points.items())
    )
    assert_rows(
        run(
            "simplify_tracks",
            "obs_id bigint, feed string, icao string, ts double, lat double, lon double",
        ),
        [
            itemgetter("obs_id", "feed", "hex", "ts", "lat", "lon")(track[index])
            for track in tracks.values()
            for index in by_hand.douglas_peucker(
                [(row["lon"], row["lat"]) for row in track], 0.001
            )
        ],
    )


def test_resolve_url(run, table):
    counts = Counter(
        url for page in table("index_pages") for _, url in by_hand.extract_links(page)
    )
    expected = [(url, by_hand.file_name(url), n) for url, n in counts.items()]
    assert_rows(
        run("resolve_url", "url string, file_name string, n_links bigint"), expected
    )


def test_pending_files(run, table):
    stored_keys = {row["object_key"] for row in table("lake_objects")}
    candidates = [
        (*file, "bronze" + urlsplit(file[0]).path) for file in get_listed_files(table)
    ]
    assert_rows(
        run("pending_files", f"{REQUEST_SCHEMA}, object_key string"),
        [row for row in candidates if row[-1] not in stored_keys],
    )


def test_first_n_files(run, table):
    files_by_feed_day = group_by_key(
        (file[1:3], file) for file in sorted(get_listed_files(table), key=itemgetter(3))
    )
    expected = [
        (*file, queue_no)
        for files in files_by_feed_day.values()
        for queue_no, file in enumerate(files[:100], 1)
    ]
    assert_rows(run("first_n_files", f"{REQUEST_SCHEMA}, queue_no int"), expected)


def test_write_bronze(run, table):
    downloads = [
        (file, file["content"] or b"")
        for file in get_linked_files(table)
        if file["status"] == 200
    ]
    assert_rows(
        run(
            "write_bronze", "url string, batch_day date, size_bytes bigint, md5 string"
        ),
        [
            (file["url"], file["batch_day"], len(content), md5(content).hexdigest())
            for file, content in downloads
        ],
    )


def test_write_csv_table(run, table):
    assert_rows(
        run("write_csv_table", schemas.AIRCRAFT),
        [row.values() for row in table("aircraft")],
    )


def test_read_snapshots(run, table):
    record_counts = [(file, by_hand.verdict(file)[1]) for file in table("source_files")]
    assert_rows(
        run("read_snapshots", "url string, now double, n_records bigint"),
        [
            (file["url"], number(by_hand.parse_document(file), "now"), n)
            for file, n in record_counts
            if n is not None
        ],
    )


def test_normalize_envelope(run, table):
    expected = []
    for file in table("raw_snapshots"):
        document = by_hand.parse_document(file)
        n = by_hand.count_records(document)
        expected.append(
            (
                file["file_path"],
                isinstance(document, dict) and n is not None,
                number(document, "now"),
                n,
            )
        )
    schema = "file_path string, has_envelope boolean, now double, n_records bigint"
    assert_rows(run("normalize_envelope", schema), expected)


def test_split_malformed(run, table):
    verdicts = [(file, *by_hand.verdict(file)) for file in table("raw_snapshots")]
    assert_rows(
        run(
            "split_malformed",
            "file_path string, feed string, batch_day date, file_name string, verdict string",
        ),
        [
            (*list(file.values())[:4], verdict)
            for file, verdict, n in verdicts
            if n is None
        ],
    )


def test_explode_snapshots(run, table):
    schema = """file_path string, pos int, ts double, hex string, r string, t string, flight string,
        alt_baro string, gs string, emergency string, lat double, lon double"""
    readers = {
        "hex": text,
        "r": text,
        "t": text,
        "flight": text,
        "alt_baro": numeric,
        "gs": numeric,
    }
    readers |= {"emergency": text, "lat": number, "lon": number}
    assert_rows(
        run("explode_snapshots", schema).withColumns(
            {name: to_number(name) for name in ("alt_baro", "gs")}
        ),
        [
            (
                file["file_path"],
                pos,
                number(document, "now") or 0.0,
                *(read(r, key) for key, read in readers.items()),
            )
            for file, document in documents(table("raw_snapshots"))
            for pos, r in enumerate(get_records(document))
        ],
    )


def test_resolve_timestamp(run, table):
    groups = group_by_key(
        ((file["file_path"], source), ts)
        for file, document in documents(table("raw_snapshots"))
        for ts, source in by_hand.get_timestamps_with_source(document)
    )
    schema = "file_path string, ts_source string, n_records bigint, first_ts double, last_ts double"
    assert_rows(
        run("resolve_timestamp", schema),
        [
            (path, source, len(ts), source and min(ts), source and max(ts))
            for (path, source), ts in groups.items()
        ],
    )


def test_normalize_registry_and_drop_blank_icao(run, table):
    entries = [
        (
            row["line_id"],
            row["dump_day"],
            icao,
            *(entry.get(key) or "" for key in REGISTRY_KEYS),
        )
        for row, error, icao, entry in registry_lines(table)
        if not error
    ]
    assert_rows(run("normalize_registry", schemas.REGISTRY_HISTORY), entries)
    assert_rows(
        run("drop_blank_icao", "line_id bigint, dump_day date, icao string"),
        [row[:3] for row in entries],
    )


def test_null_if_nan(run, table):
    counts = Counter(row["gs"] for row in table("observations"))
    expected = [
        (speed, n, numeric({"gs": speed and speed.rstrip("df")}, "gs"))
        for speed, n in counts.items()
    ]
    assert_rows(
        run("null_if_nan", "gs string, n_reports bigint, cast_speed double"), expected
    )
