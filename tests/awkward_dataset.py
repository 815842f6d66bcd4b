"""Generate a small dataset with a high rate of edge cases.

All data is synthetic, including the deliberately corrupted files, pages and lines. Values are sampled
from short lists so that ties, boundary values, midnight, the poles and longitude 180 all occur.
"""

import gzip
import json
import random
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

DAYS = [date(2024, 1, 1), date(2024, 1, 2), date(2024, 2, 1), date(2024, 3, 1)]
FEED_NAMES = ["north", "south", "süd west"]
ADDRESSES = ["000001"] * 8 + [
    "a1b2c3",
    "A1B2C3",
    "~a1b2c3",
    "000123",
    "40e123",
    "",
    'x,"y\n',
    " pad ",
    None,
]
ADDRESSES += [f"{n:06x}" for n in range(0xC0, 0xCA)]
TYPES = [
    "B738",
    "B738",
    "b738",
    "A320",
    "C172",
    "GLF6",
    "ZERO",
    "NEG",
    "NULL",
    "GONE",
    " A320",
    "",
    None,
]
REGISTRATIONS = ["N1", "n1 ", "N2", "N3", "NA", "", 'D-Ä,"x"', None]
ALTITUDES = ["ground"] * 7 + [
    "1000",
    "1500",
    "1999.5",
    "2000",
    "2500",
    "-300",
    " 3500",
    "1.2e4",
    "10000",
    "30000",
]
ALTITUDES += [
    "+5.",
    ".5",
    "nan",
    "Infinity",
    "1e999",
    "99000f",
    "0x10",
    "Ground",
    "",
    None,
]
SPEEDS = ["50", "49.9", "120.5", "300", "450 ", "450", "0", "900d", "NaN", None]
EMERGENCIES = ["none"] * 4 + [None] * 3 + ["general", "general", "nordo", "", "None"]
COORDINATES = [
    (47.0, 8.0),
    (47.0, 8.0),
    (47.24, 8.26),
    (0.0, 0.0),
    (-33.9, 179.99),
    (-33.9, -179.99),
    (-33.9, 180.0),
]
COORDINATES += [
    (89.99, 10.0),
    (89.99, -170.0),
    (90.0, -180.0),
    (-90.0, 45.0),
    (91.0, 8.0),
    (47.0, None),
    (None, None),
]
TIME_STEPS = [0] * 14 + [0.125, 0.5, 2.5, 5, 5, 5, 10, 30, 30.5, 60, 60.5]
TIME_GAPS = [300, 300.5, 600, 1800, 1800.5, 7200]

_INT_COLUMNS = {"status", "num_results", "page"}


def write(output_dir, seed=7):
    rng = random.Random(seed)
    responses = list(_generate_source_files(rng))
    observations = list(_generate_observations(rng))
    tables = {
        "observations": rng.sample(observations, len(observations)),
        "raw_snapshots": _generate_raw_snapshots(rng),
        "source_files": responses,
        "index_pages": _generate_index_pages(rng, responses),
        "lake_objects": _generate_lake_objects(rng, responses),
        "registry_lines": _generate_registry_lines(rng),
        "registry_history": _generate_registry_history(rng),
        "fuel_documents": _generate_fuel_documents(),
        "fuel_rates": _generate_fuel_rates(),
        "aircraft": _generate_aircraft(rng),
        "stored_positions": _generate_stored_positions(rng),
        "api_requests": _generate_api_requests(rng),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(list(rows))
        fields = [
            field.with_type(pa.int32()) if field.name in _INT_COLUMNS else field
            for field in table.schema
        ]
        pq.write_table(table.cast(pa.schema(fields)), output_dir / f"{name}.parquet")


def _midnight_epoch(day):
    return datetime(day.year, day.month, day.day, tzinfo=UTC).timestamp()


def _to_utc_datetime(seconds):
    return datetime.fromtimestamp(seconds, UTC)


def _place(rng):
    return [
        coord if coord is None else coord + rng.choice([0, 0, 0, 0.004, -0.01, 0.03])
        for coord in rng.choice(COORDINATES)
    ]


def _generate_observations(rng):
    obs_ids = iter(rng.sample(range(10_000), 4_000))
    for day in DAYS:
        ts = _midnight_epoch(day) - 70
        for _ in range(1_000):
            ts += rng.choice(TIME_GAPS if rng.random() < 0.02 else TIME_STEPS)
            (lat, lon), (last_lat, last_lon) = _place(rng), _place(rng)
            last_position = {
                "lat": last_lat,
                "lon": last_lon,
                "nic": 8,
                "rc": 186,
                "seen_pos": rng.choice([None, 90.0]),
            }
            row = {
                "obs_id": next(obs_ids),
                "feed": rng.choice(FEED_NAMES),
                "batch_day": day,
                "received_at": _to_utc_datetime(
                    ts + rng.choice([1, 60, 60.5, 61, 90_000])
                ),
                "ts": None if rng.random() < 0.03 else ts,
                "hex": rng.choice(
                    ADDRESSES[: len(ADDRESSES) - day.month % 2 * day.day * 2]
                ),
                "type": rng.choice(["adsb_icao", "mlat", None]),
                "flight": rng.choice(["AB1     ", "AB1", "AB2 ", "        ", "", None]),
                "r": rng.choice(REGISTRATIONS),
                "t": rng.choice(TYPES),
                "db_flags": rng.choice([None, 0, 1, 6, 8]),
                "alt_baro": rng.choice(ALTITUDES),
                "alt_geom": 1200.0,
                "gs": rng.choice(SPEEDS),
                "track": rng.choice([None, 0.0, 359.0, 90.0]),
                "baro_rate": rng.choice([None, 0.0, 640.0, -1280.0]),
                "squawk": rng.choice(["7700", "1200", " 1200", "", None]),
                "emergency": rng.choice(EMERGENCIES),
                "category": rng.choice(["A1", "A3", "", None]),
                "nav_modes": rng.choice([None, [], ["tcas"]]),
                "lat": lat,
                "lon": lon,
                "nic": 8,
                "seen_pos": rng.choice([None, 0.0, 0.5, 5.0]),
                "seen": 0.1,
                "rssi": -12.5,
                "last_position": rng.choice([None, last_position]),
                "acas_ra": rng.choice([None, "{}"]),
            }
            yield from [row] * rng.choice([1] * 12 + [2, 3])


def _generate_record(rng, now):
    lat, lon = _place(rng)
    field_choices = {
        "hex": [*ADDRESSES, 123456],
        "type": ["adsb_icao", 5],
        "r": [*REGISTRATIONS, ["N1"]],
        "t": [*TYPES, 737, True],
        "alt_baro": [*ALTITUDES, 35000, -25, 1.5e4, True, [1]],
        "gs": [*SPEEDS, 431.7, 0, {"kt": 1}],
        "emergency": [*EMERGENCIES, 1],
        "lat": [lat, lat, 47, "47.5", True],
        "lon": [lon, lon, 1e-7, "NaN"],
        "nic": [8, 8.0, 1.5, "8", None],
        "nav_modes": [[], ["vnav", "tcas"], "tcas", None],
        "lastPosition": [{"lat": 1.25, "lon": 2}, {"lat": "1"}, {}, [1], None],
        "seen": [0.4, 0, None, "1"],
        "timestamp": [None] * 12 + [now + 0.25, int(now), "1704067200"],
        "Hex": ["decoy"],
    }
    text = json.dumps(
        {
            key: rng.choice(values)
            for key, values in field_choices.items()
            if rng.random() < 0.85
        }
    )
    edge_cases = [
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        json.dumps(text),
        '{"hex": 1, "hex": "twice", "gs": 1, "gs": "2"}',
    ]
    return rng.choice(edge_cases) if rng.random() < 0.12 else text


def _generate_document(rng, day):
    now = _midnight_epoch(day) + rng.choice(
        [-0.5, 0, 4.125, 5, 5, 10.1] + list(range(15, 200, 5))
    )
    records = (
        "["
        + ",\n".join(
            _generate_record(rng, now) for _ in range(rng.choice([1, 3, 12, 20]))
        )
        + "]"
    )
    body = f'{{"now": {now}, "messages": 5, "aircraft": {records}}}'
    edge_cases = [
        *(
            f'{{"now": {ts}, "aircraft": {records}}}'
            for ts in (0, "null", int(now), f'"{now}"', "true")
        ),
        *(
            f'{{"now": {now}, "aircraft": {aircraft}}}'
            for aircraft in ("[]", "null", "{}", '"[]"')
        ),
        *(
            f'{{"aircraft": {records}}}',
            records,
            records,
            f'{{"now": {now}}}',
            "[]",
            "null",
            "12",
            f"\n {body}\r\n",
        ),
        *(
            body[:-7],
            body + " x",
            body + body,
            body + "]",
            f"{body},{body}",
            body.replace('"now"', "'now'"),
        ),
        *("", " ", "<html>busy</html>", "\ufeff" + body, None),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.5 else body


def _generate_file_names(rng):
    names = [f"0000{second:02d}Z.json.gz" for second in range(0, 60, 5)] + [
        "120000Z.json.gz",
        "235955Z.json.gz",
    ]
    names += [
        "000003Z.json.gz",
        "240000Z.json.gz",
        "000060Z.json.gz",
        "000100z.json.gz",
        "000105Z.json.gz.tmp",
    ]
    for feed in FEED_NAMES[:2]:
        for day in DAYS:
            yield from ((feed, day, name) for name in rng.sample(names, 16))


def _generate_raw_snapshots(rng):
    for feed, day, name in _generate_file_names(rng):
        yield {
            "file_path": f"raw/{feed}/day={day:%Y%m%d}/{name}",
            "feed": feed,
            "batch_day": day,
            "file_name": name,
            "stored_at": _to_utc_datetime(_midnight_epoch(day)),
            "body": _generate_document(rng, day),
        }


def _generate_source_files(rng):
    for feed, day, name in _generate_file_names(rng):
        raw = (_generate_document(rng, day) or "").encode()
        gzipped = gzip.compress(raw, mtime=0)
        multi_member_gzip = gzip.compress(raw[:9], mtime=0) + gzip.compress(
            raw[9:], mtime=0
        )
        corrupted = [
            gzipped[:-5],
            gzipped + b"junk",
            raw.replace(b"e", b"\xff", 1),
            b"\x1f\x8b",
            b"\x1f",
            None,
        ]
        yield {
            "url": f"https://archive.example/{feed}/{day:%Y/%m/%d}/{name}",
            "feed": feed,
            "batch_day": day,
            "file_name": name,
            "status": rng.choice([200] * 20 + [404, 503, None]),
            "content": rng.choice([raw, gzipped, multi_member_gzip] * 10 + corrupted),
        }


def _generate_index_pages(rng, responses):
    link_templates = [
        *['<a href="{name}">x</a>'] * 6,
        *(
            "<A\n HREF = '{name}'>",
            "<a href={name}>",
            '<a title="a > b" href="./{name}">',
            '<a href="{url}"/>',
        ),
        *(
            '<a href="../{day:%d}/{name}">',
            '<a href="{path}">',
            '<a href="//archive.example{path}">',
        ),
        *('<a href="{escaped}">', "<a title='href=\"no.json.gz\"' href='x/../{name}'>"),
        '<a hreflang=en href="{name}">',
        *(
            '<a data-href="{name}">',
            '<link href="{name}">',
            '<abbr href="{name}">',
            '<a href="{name}?a=1&amp;b=2">',
        ),
        *(
            '<!-- <a href="{name}"> -->',
            '<script>"<a href={name}>"</script>',
            "<img alt='<a href=\"{name}\">'>",
        ),
        *(
            '<a href="dead{name}">',
            '<a href="get?file={name}">',
            '<a href="../../../../../../../{name}">',
            "<a>",
        ),
    ]
    pages = {}
    for row in responses:
        name, url = row["file_name"], row["url"]
        path = url.removeprefix("https://archive.example")
        values = {"name": name, "url": url, "path": path, "day": row["batch_day"]}
        values["escaped"] = name.replace("Z", rng.choice(["&#90;", "&#x5a;"])).replace(
            ".gz", "&period;gz"
        )
        links = [
            template.format(**values) for template in rng.choices(link_templates, k=2)
        ]
        pages.setdefault(
            (url.removesuffix(name), row["feed"], row["batch_day"]), []
        ).extend(links)
    pages["https://archive.example/long/2024/01/01/", "long", DAYS[0]] = [
        *(f'<a href="{i:06d}Z.json.gz">' for i in range(260, 0, -1)),
        *(f'<a href="{row["url"]}">' for row in responses[-4:]),
    ]
    pages["https://archive.example/down/2024/02/01/", "down", DAYS[2]] = []
    for (url, feed, day), links in pages.items():
        yield {
            "page_url": url,
            "feed": feed,
            "batch_day": day,
            "html": "\n".join(links) or None,
        }


def _generate_lake_objects(rng, responses):
    keys = [
        "notes.txt",
        "bronze/north/000000Z.json.gz",
        "bronze/north/2024/02/30/a.json.gz",
        "bronze//2024/01/01/a",
    ]
    keys += [
        "gold/north/2024-01-01/_SUCCESS",
        "gold/north/2024/01/01/x",
        "raw/north/day=20240101/",
        "a/b/2024-1-1/c",
    ]
    keys += [
        "raw/north/day=20240101/a.json.gz",
        "bronze/down/2023/12/01/x/y.json.gz",
        "bronze/down/2023/11/01/a.tmp",
    ]
    keys += [f"bronze/long/2024/01/01/{i:06d}Z.json.gz" for i in range(0, 260, 3)]
    for row in rng.sample(responses, 40):
        path = row["url"].removeprefix("https://archive.example")
        keys += ["bronze" + path, "silver" + path.replace(".json.gz", ".parquet")][
            : rng.choice([1, 2, 2, 2])
        ]
    for key in keys:
        yield {
            "object_key": key,
            "size_bytes": rng.choice([0, 9, 9, 2**33]),
            "modified_at": _to_utc_datetime(rng.randrange(3)),
        }


def _generate_registry_lines(rng):
    edge_cases = [
        "",
        " \t",
        "null",
        "[]",
        '[{"icao": "a"}]',
        '"a1b2c3"',
        '{"icao": "a1b',
    ]
    edge_cases += ['{"icao": "a"} x', "{'icao': 'a'}"]
    edge_cases += [
        '{"icao": 1, "icao": "twice", "reg": "A", "reg": "B"}',
        '\u00a0{"icao": "padded"}\f',
    ]
    field_choices = {
        "icao": [*ADDRESSES, "~", "~~ab~", 7, ["a"]],
        "reg": REGISTRATIONS,
        "icaotype": TYPES,
        "year": [1999],
    }
    field_choices |= dict.fromkeys(
        ["manufacturer", "model", "ownop", "owner"], ["Acme", 'Ünï, "Air"', "", None]
    )
    for line_id in rng.sample(range(1_000), 200):
        entry = {
            key: rng.choice(values)
            for key, values in field_choices.items()
            if rng.random() < 0.9
        }
        line = (
            rng.choice(edge_cases)
            if rng.random() < 0.25
            else json.dumps(entry, ensure_ascii=rng.random() < 0.5)
        )
        yield {
            "line_id": line_id,
            "dump_day": date(2024, rng.choice([4, 5]), 1),
            "line": line,
        }
    yield {"line_id": 1_000, "dump_day": date(2024, 6, 1), "line": "nothing usable"}


def _generate_registry_history(rng):
    dump_days = [
        date(2023, 11, 1),
        date(2024, 1, 1),
        date(2024, 1, 2),
        date(2024, 2, 15),
        date(2024, 4, 1),
    ]
    entries = [
        (rng.choice(ADDRESSES) or "ffffff", rng.choice(REGISTRATIONS))
        for _ in range(90)
    ]
    entries += [(f"e{n + step:05x}", f"CHAIN{n}") for n in range(40) for step in (0, 1)]
    entries += [(f"d{n:05x}", "PENDING") for n in range(11)] + [
        (f"b{n:05x}", "TEN") for n in range(10)
    ] * 4
    for entry_id, (icao, registration) in zip(
        rng.sample(range(1_000), len(entries)), entries, strict=True
    ):
        details = {
            name: rng.choice(["", "", "", "", None, "Acme"])
            for name in ("manufacturer", "model", "owner")
        }
        yield {
            "entry_id": entry_id,
            "dump_day": rng.choice(dump_days),
            "icao": icao,
            "registration": registration,
            "type": "A320" if registration == "TEN" else rng.choice(TYPES),
            "ownop": (
                "Ten Air"
                if registration == "TEN"
                else rng.choice(["Acme", "acme", "", None])
            ),
            **details,
        }


def _generate_fuel_documents():
    bodies = [
        '{"B738": {"galph": 850, "name": "Old", "category": "Jet"}, "A320": {"galph": " 8e2"}, "": {"galph": 5},'
        ' "C172": {"galph": 9}, "GLF6": {"galph": 1}, "GLF6": "see above", "b738": {"galph": true}, "X": null}',
        '{"B738": {"galph": "n/a"}, "A320": 7, "A320": {"galph": 790.5, "source": "s"}, "C172": {"galph": 0},'
        ' "NEG": {"galph": -5}, "GONE": {"name": "No rate"}, "NULL": {"galph": null}, "ZERO": [{"galph": 3}]}',
        *(
            '{"B738": {"galph": 1}, "A3',
            '{"B738": {"galph": 2}} x',
            '[{"galph": 3}]',
            "{}",
            "",
            None,
        ),
    ]
    return [
        {"doc_day": date(2024, 1 + n // 2, 10 + n), "body": body}
        for n, body in enumerate(bodies)
    ][::-1]


def _generate_fuel_rates():
    rates = {
        "B738": 850.0,
        "b738": 10.0,
        "A320": 850.0,
        "C172": 9.5,
        "ZERO": 0.0,
        "NEG": -5.0,
        "NULL": None,
        "": 7.0,
    }
    categories = {
        "B738": "Jet",
        "A320": "Jet",
        "C172": "",
        "ZERO": "Glider",
        "": "Blank",
    }
    for key, galph in rates.items():
        yield {
            "aircraft_type": key,
            "name": key,
            "galph": galph,
            "category": categories.get(key),
            "source": "list",
        }


def _generate_aircraft(rng):
    addresses = sorted(
        {address for address in ADDRESSES if address} - {"a1b2c3", "0000c1"}
    ) + ["unseen"]
    for index, icao in enumerate(addresses):
        details = {
            name: rng.choice(["Acme", "", None])
            for name in ("owner", "manufacturer", "model")
        }
        yield {
            "icao": icao,
            "registration": rng.choice(REGISTRATIONS),
            "type": TYPES[index % len(TYPES)],
            **details,
        }


def _generate_stored_positions(rng):
    timestamps = [
        _midnight_epoch(day) + offset
        for day in (date(2023, 11, 30), date(2023, 12, 1), *DAYS)
        for offset in (-0.5, 5)
    ]
    keys = [
        (f"{icao}_{ts}", icao, ts)
        for icao in ("000001", "a1b2c3", "~A1B2C3~", "only")
        for ts in timestamps
    ]
    for position_id, icao, ts in [
        *keys,
        ("legacy", "000001", timestamps[0]),
        ("a_b_1e5", None, None),
    ]:
        yield {
            "id": position_id,
            "icao": rng.choice([icao, icao, icao, None]),
            "ts": rng.choice([ts, ts, ts, None, timestamps[0]]),
            "lat": 1.0,
            "lon": rng.choice([2.0, None]),
            "altitude_baro": rng.choice([3.0, None]),
            "ground_speed": 4.0,
        }


def _generate_api_requests(rng):
    days = [
        "2024-01-01",
        "2024-1-2",
        "2023-12-31",
        "2024-02-01",
        "2024-02-29",
        "2023-02-29",
        "20240101",
        "",
        None,
    ]
    days += [
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01T00:00",
        "2024-001-01",
        "0000-01-01",
        "24-01-01",
    ]
    for request_id in range(500):
        yield {
            "request_id": request_id,
            "asked_at": _to_utc_datetime(0),
            "endpoint": rng.choice(
                ["list", "details", "positions", "stats", "co2", "co2", "CO2"]
            ),
            "icao": rng.choice([*ADDRESSES, "unseen", "unknown"]),
            "day_text": rng.choice(days),
            "num_results": rng.choice([None, None, 0, 1, 3, 7, 250, -1, 2**31 - 1]),
            "page": rng.choice([None, 0, 1, 2, 5, -1, 2**31 - 1]),
        }
