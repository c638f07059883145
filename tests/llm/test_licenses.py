import math

import pytest
import regex

from pitchcast.llm import queries
from pitchcast.llm.license_notices import NOTICES, DISTINCTIVE_PHRASES
from pitchcast.llm.licenses import compute_num_bands, scan_licenses
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_sorted_rows


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:], strict=False))


def reference_license_matches(rows, notices=NOTICES):
    """Match every template against every passage of every document by brute force, without hashing."""
    results = set()
    distinctive_shingles = {
        shingle for phrase in DISTINCTIVE_PHRASES for shingle in shingles(phrase)
    }
    for doc_id, text in rows:
        doc_shingles, matches = shingles(text), []
        for name, notice in notices:
            template_shingles = set(shingles(notice))
            window_size = math.ceil(len(template_shingles) / 0.8)
            for start in (
                i
                for i, shingle in enumerate(doc_shingles)
                if shingle in template_shingles
            ):
                overlap = template_shingles & {
                    *doc_shingles[start : start + window_size]
                }
                if (
                    len(overlap) / len(template_shingles) >= 0.8
                    and template_shingles & distinctive_shingles <= overlap
                ):
                    matches.append(
                        (
                            len(overlap) / len(template_shingles),
                            start,
                            len(template_shingles),
                            name,
                        )
                    )
        best_by_license = {}
        for score, start, size, name in sorted(
            matches, key=lambda match: (-match[0], match[1])
        ):
            if not any(
                s > score and 2 * (min(start + size, pos + n) - max(start, pos)) > size
                for s, pos, n, _ in matches
            ):
                best_by_license.setdefault(name, (doc_id, name, score, start))
        results |= {*best_by_license.values()}
    return sort_rows(results)


def test_num_bands_is_minimum_for_target_recall():
    num_bands = compute_num_bands(window=8, threshold=0.8, recall=0.9999)
    assert (1 - 1 / 8.25) ** num_bands <= 1e-4 < (1 - 1 / 8.25) ** (num_bands - 1)


def test_finds_all_notices_at_every_window_offset_and_among_edge_case_rows(make):
    rows = [
        (
            100 * i + offset,
            f"{generate_prose(i, offset)} {notice} {generate_prose(offset, 3 * (offset % 3))}",
        )
        for i, (_, notice) in enumerate(NOTICES)
        for offset in range(8)
    ]
    rows += [
        *make_edge_case_rows(),
        (None, "All rights reserved"),
        (7, rows[7][1]),
        (9100, f"{generate_prose(1, 30_000)} {NOTICES[1][1]}"),
    ]
    actual = collect_sorted_rows(scan_licenses(documents(make, rows)))
    assert actual == reference_license_matches(rows)
    assert {(100 * i + 5, name, 1.0, 5) for i, (name, _) in enumerate(NOTICES)} <= set(
        actual
    )
    assert actual[-2:] == [
        (9100, "MIT", 1.0, 30_000),
        (None, "LicenseRef-Proprietary", 1.0, 0),
    ]


def test_custom_templates_match_commented_and_edited_but_not_fragmented_notices(
    make, no_broadcasts
):
    words = [f"term{i}" for i in range(42)]
    notice = " ".join(words)
    other_version = " ".join([*words[:-1], "second"])
    templates = [
        ("Own-1", notice),
        ("Own-1", notice),
        ("Own-2", other_version),
        ("Tiny", "two words"),
        ("No", None),
    ]
    rows = [
        (
            1,
            "\n".join(
                f" * {' '.join(words[i : i + 6]).upper()}" for i in range(0, 42, 6)
            ),
        ),
        (2, " ".join([*words[:20], "changed", *words[21:]])),
        (
            3,
            f" {generate_prose(3, 50)} ".join(
                " ".join(words[i : i + 12]) for i in range(0, 40, 10)
            ),
        ),
        (4, " ".join(words[:25]) + " two words"),
        (5, " ".join(words[:-1])),
    ]
    matches_df = scan_licenses(
        documents(make, rows), make("license string, text string", templates)
    )
    tied_matches = [(5, "Own-1", 0.975, 0), (5, "Own-2", 0.975, 0)]
    assert collect_sorted_rows(matches_df) == [
        (1, "Own-1", 1.0, 0),
        (2, "Own-1", 0.925, 0),
        *tied_matches,
    ]


def test_reports_all_declared_licenses_but_not_similar_variants(make):
    def make_gnu_notice(variant, version):
        return (
            f"you can redistribute it and/or modify it under the terms of the GNU {variant} Public License as published "
            f"by the Free Software Foundation, either version {version} of the License"
        )

    bsd_preamble, third_clause = (
        next(text for name, text in NOTICES if name == f"BSD-{n}-Clause")
        for n in (2, 3)
    )
    licenses_by_text = {
        f"{make_gnu_notice('General', 3)} {generate_prose(1, 200)} {make_gnu_notice('General', 2).replace('terms', 'rules')}": "GPL-2.0 GPL-3.0",
        make_gnu_notice("Lesser General", 3): "LGPL-3.0",
        make_gnu_notice("Lesser General", 2.1): "LGPL-2.1",
        make_gnu_notice("Library General", 2): "",
        make_gnu_notice("General", 4): "",
        "It is licensed under the GNU General Public License, version 1.": "GPL-1.0",
        f"{bsd_preamble} {generate_prose(2, 70)} {third_clause}": "BSD-3-Clause",
        f"{bsd_preamble} {generate_prose(3, 300)} {bsd_preamble} {generate_prose(2, 70)} {third_clause}": "BSD-2-Clause BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause\nSPDX-License-Identifier: BSD-3-Clause": "BSD-2-Clause BSD-3-Clause",
        "// SPDX-License-Identifier: MIT": "MIT",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "All rights reserved. " * 5000: "LicenseRef-Proprietary",
    }
    matches_df = scan_licenses(documents(make, list(enumerate(licenses_by_text))))
    expected = [
        (doc_id, name)
        for doc_id, names in enumerate(licenses_by_text.values())
        for name in names.split()
    ]
    assert collect_sorted_rows(matches_df, "doc_id", "license") == expected


def test_template_shorter_than_shingle_matches_exactly_when_min_words_allows(make):
    docs = documents(make, [(1, "It is public domain."), (2, "domain public")])
    templates = make("license string, text string", [("PD", "Public Domain")])
    assert collect_sorted_rows(scan_licenses(docs, templates, min_words=2)) == [
        (1, "PD", 1, 2)
    ]


def test_handles_empty_input_and_rejects_non_overlapping_windows(make):
    assert collect_sorted_rows(scan_licenses(documents(make, []))) == []
    with pytest.raises(ValueError, match="overlapping"):
        scan_licenses(documents(make, []), window=8, stride=8)


def test_license_scan_query_matches_brute_force(spark, data_dir):
    actual = collect_sorted_rows(queries.license_scan(spark, data_dir))
    assert actual == reference_license_matches(read_table_rows(data_dir))
    assert len({row[1] for row in actual}) >= 5
