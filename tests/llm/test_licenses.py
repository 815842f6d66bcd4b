"""License statements in this file are synthetic test data and do not license anything."""

import math
import random
import re

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from wakeline.llm import queries
from wakeline.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    Template,
    standard_templates,
)
from wakeline.llm.licenses import LicenseIndex, compute_num_bands, scan_licenses


def shingles(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.encode().lower().decode())
    return list(zip(words, words[1:], words[2:], strict=False))


def best_containment(text_shingles, template):
    """Return the template's maximum containment over sliding windows of the text's shingles."""
    template_shingles = shingles(template)
    distinct = set(template_shingles)
    window_size = math.ceil(1.25 * len(template_shingles))
    starts = (
        start for start, shingle in enumerate(text_shingles) if shingle in distinct
    )
    return max(
        (
            len(distinct & set(text_shingles[start : start + window_size]))
            for start in starts
        ),
        default=0,
    ) / len(distinct)


@pytest.fixture(scope="module")
def scan():
    index = LicenseIndex(standard_templates(), 0.8, 1e-6)
    return lambda *texts: index.scan(pa.array(texts, pa.string())).to_pylist()


def test_num_bands_is_minimal_for_target_miss_rate():
    n_bands = compute_num_bands(0.2, 1e-6)
    assert (1 - 0.2**2) ** n_bands <= 1e-6 < (1 - 0.2**2) ** (n_bands - 1)


def test_lsh_scan_matches_brute_force():
    rng = random.Random(5)
    templates = [
        Template(f"L{size}", generate_prose(f"license {size}", size))
        for size in (3, 4, 6, 9, 15, 28, 29, 60, 150)
    ]

    def apply_random_edits(template):
        edits = [lambda word: word, lambda word: "", lambda word: f"{word} extra"]
        return " ".join(
            rng.choices(edits, [93, 4, 3])[0](word) for word in template.text.split()
        )

    texts = [
        " ".join(
            f"{generate_prose(rng.random(), rng.randrange(1, 90))} {apply_random_edits(template)}"
            for template in sampled_templates
        )
        for sampled_templates in (rng.choices(templates, k=3) for _ in range(300))
    ]
    n_matches = 0
    for text, matches in zip(
        texts,
        LicenseIndex(templates, 0.8, 1e-6).scan(pa.array(texts)).to_pylist(),
        strict=True,
    ):
        containments = {
            template.license: best_containment(shingles(text), template.text)
            for template in templates
        }
        expected = {
            name: containment
            for name, containment in containments.items()
            if containment >= 0.8
        }
        assert {match["license"]: match["containment"] for match in matches} == expected
        n_matches += len(expected)
    assert 300 < n_matches < 800


def test_each_standard_template_matches_only_its_own_license(scan):
    templates = standard_templates()
    results = scan(
        *(
            f"{generate_prose(i, i + 1)}\n{text}\n{generate_prose(0, 9)}"
            for i, (_, text) in enumerate(templates)
        )
    )
    assert [{match["license"] for match in matches} for matches in results] == [
        {name} for name, _ in templates
    ]


def test_matches_report_character_offsets(scan):
    text = "Été 🙂. RELEASED UNDER THE\n   mit license; otherwise all rights reserved. All rights reserved."
    (matches,) = scan(text)
    assert [text[match["start_char"] : match["end_char"]] for match in matches] == [
        "THE\n   mit license",
        "all rights reserved",
    ]


def test_ignores_scattered_words_and_statements_split_across_documents(scan):
    scattered = (
        f"GNU General Public License {generate_prose(1, 30)} Public License version 3"
    )
    assert scan(scattered, "it says all rights", "reserved for later") == [[], [], []]


def test_scans_edge_case_rows_and_detects_statement_at_end_of_long_text(spark):
    rows = [
        *make_edge_case_rows(),
        (500, generate_prose("long", 200_000) + " All rights reserved"),
    ]
    scanned = scan_licenses(with_conflicting_columns(documents(spark, rows))).collect()
    assert len(scanned) == len(rows)
    matched_rows = [
        (row.doc_id, row.licenses, row.kept) for row in scanned if row.licenses != []
    ]
    assert matched_rows == [(500, [ALL_RIGHTS_RESERVED], "own kept")]


def test_handles_empty_inputs_and_rejects_short_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert (
        scan_licenses(documents(spark, ["All rights reserved"]), templates=[])
        .first()
        .licenses
        == []
    )
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents(spark, []), [Template("MIT", "MIT License")])


def test_detects_all_license_statements_in_sample(spark, sample_dir, sample_documents):
    statements = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        ALL_RIGHTS_RESERVED: "All rights reserved",
        "MIT": "the MIT License",
    }
    expected = {
        row["doc_id"]: [
            name for name, statement in statements.items() if statement in row["text"]
        ]
        for row in sample_documents
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.licenses
        for row in queries.stated_licenses(spark, sample_dir).collect()
    } == expected
