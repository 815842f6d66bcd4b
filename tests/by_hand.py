"""Naive single-machine reference implementations of logic that cannot be expressed in SQL."""

import gzip
import json
import math
import re
import zlib
from collections import defaultdict
from datetime import date, timedelta
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import numpy as np

INVALID = object()


def parse(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return INVALID


def is_gzip(content):
    return (content or b"").startswith(b"\x1f\x8b")


def decode(content):
    try:
        return (gzip.decompress(content) if is_gzip(content) else content).decode()
    except (AttributeError, OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def get(holder, key, *types):
    value = holder.get(key) if isinstance(holder, dict) else None
    return value if type(value) in types else None


def text(holder, key):
    return get(holder, key, str)


def number(holder, key):
    value = get(holder, key, int, float)
    return None if value is None else float(value)


def numeric(holder, key):
    value = text(holder, key)
    if value is None:
        return number(holder, key)
    is_decimal = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value)
    return float(value) if is_decimal and math.isfinite(float(value)) else None


def get_records(document):
    return document if isinstance(document, list) else get(document, "aircraft", list)


def count_records(document):
    records = (
        []
        if isinstance(document, dict) and document.get("aircraft", 0) is None
        else get_records(document)
    )
    return None if records is None else len(records)


def parse_document(file):
    return parse(file["body"] if "body" in file else decode(file["content"]))


def verdict(file):
    """Return a file's validation status and record count (None if the file is invalid)."""
    document = parse_document(file)
    n_records = count_records(document)
    error_checks = {
        "not_snapshot": not file["file_name"].endswith(".json.gz"),
        "http_error": file.get("status", 200) != 200,
        "empty_file": not file.get("content") and not file.get("body"),
        "bad_encoding": "content" in file and decode(file["content"]) is None,
        "bad_json": document is INVALID,
        "bad_shape": n_records is None,
    }
    error = next((name for name, failed in error_checks.items() if failed), None)
    return (error, None) if error else ("ok" if n_records else "no_records", n_records)


def documents(files):
    """Yield (file, parsed document) for each snapshot file that contains an array of records."""
    for file in files:
        if file["file_name"].endswith(".json.gz") and file.get("status", 200) == 200:
            document = parse_document(file)
            if get_records(document) is not None:
                yield file, document


def get_record_time(record, document):
    record_ts = number(record, "timestamp")
    return (number(document, "now") or None) if record_ts is None else record_ts


def get_timestamps_with_source(document):
    """Yield (timestamp, source) per record, falling back to the `seen` age only if no record has a timestamp."""
    no_timestamps = all(
        get_record_time(record, document) is None for record in get_records(document)
    )
    for record in get_records(document):
        candidates = [
            (number(record, "timestamp"), "record"),
            (number(document, "now") or None, "now"),
        ]
        candidates += [(number(record, "seen") if no_timestamps else None, "seen")]
        yield next(
            (candidate for candidate in candidates if candidate[0] is not None),
            (None, None),
        )


def compute_statistics(records):
    maxima = [
        max({numeric(record, key) for record in records} - {None}, default=None)
        for key in ("alt_baro", "gs")
    ]
    return *maxima, any(
        text(record, "emergency") not in (None, "none") for record in records
    )


def extract_links(page):
    """Return the href and absolute URL of each snapshot link."""
    links = []

    class LinkParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            href = dict(attrs).get("href") or ""
            if tag == "a" and href.endswith(".json.gz"):
                links.append((href, urljoin(page["page_url"], href)))

    LinkParser().feed(page["html"] or "")
    return links


def file_name(url):
    return urlsplit(url).path.split("/")[-1]


def parse_registry_line(line):
    """Parse a registry line into (error, ICAO address, entry). The error is None for a valid line."""
    entry = parse(line.strip())
    if not line.strip():
        return "blank", None, None
    if not isinstance(entry, dict):
        return "bad_json" if entry is INVALID else "not_object", None, None
    if not isinstance(entry.get("icao"), str):
        return "no_icao" if entry.get("icao") is None else "icao_not_text", None, None
    icao = entry["icao"].strip("~")
    return None if icao else "empty_icao", icao, entry


def fuel_rates(fuel_documents):
    rates = {}
    for row in sorted(fuel_documents, key=lambda row: row["doc_day"]):
        document = parse(row["body"])
        for key, entry in document.items() if isinstance(document, dict) else ():
            if (galph := numeric(entry, "galph")) is not None:
                rates[key] = (
                    key,
                    entry.get("name"),
                    galph,
                    entry.get("category"),
                    entry.get("source"),
                )
    return rates


def utc_day(ts):
    return date(1970, 1, 1) + timedelta(ts // 86_400)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def has_valid_coordinates(row):
    return (
        None not in (row["lat"], row["lon"])
        and abs(row["lat"]) <= 90
        and abs(row["lon"]) <= 180
    )


def distance_nm(a, b):
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 3440.065
        * math.asin(min(1, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def compute_hop_counts(origin, get_neighbours):
    hops, queue = {origin: 0}, [origin]
    for node in queue:
        for neighbour in get_neighbours(node):
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def find_connected_components(nodes, get_neighbours):
    unvisited, components = set(nodes), []
    while unvisited:
        components.append(
            frozenset(compute_hop_counts(unvisited.pop(), get_neighbours))
        )
        unvisited -= components[-1]
    return set(components)


def page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge})
    index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[index[target], index[source]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    damped_transitions = 0.85 * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damped_transitions, np.full(len(nodes), 0.15 / len(nodes))
    )
    return dict(zip(nodes, scores, strict=True))


def douglas_peucker(points, tolerance):
    """Simplify a polyline of (x, y) points and return the indices of the retained points."""

    def distance_to_segment(point, a, b):
        x = point[0] - a[0]
        y = point[1] - a[1]
        dx = b[0] - a[0]
        dy = b[1] - a[1]
        projection = (
            min(1, max(0, (x * dx + y * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        )
        return math.sqrt((x - projection * dx) ** 2 + (y - projection * dy) ** 2)

    def simplify(first, last):
        distances = [
            distance_to_segment(points[n], points[first], points[last])
            for n in range(first + 1, last)
        ]
        if not distances or max(distances) <= tolerance:
            return {first, last}
        split_index = first + 1 + distances.index(max(distances))
        return simplify(first, split_index) | simplify(split_index, last)

    return sorted(simplify(0, len(points) - 1))
