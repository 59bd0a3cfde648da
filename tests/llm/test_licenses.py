import re
import string

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import sort_rows, records
from wardgate.errors import ConfigurationError
from wardgate.llm.license_notices import LICENSE_NOTICES
from wardgate.llm.licenses import MatchConfig, scan_licenses
from wardgate.llm.queries import license_findings

NOTICES = [
    (name, notice) for name, notices in LICENSE_NOTICES.items() for notice in notices
]


def make_shingles(text: str | None) -> list[tuple]:
    word_pattern = f"[^{re.escape(string.whitespace + string.punctuation)}]+"
    words = re.findall(word_pattern.encode(), (text or "").encode().lower())
    return list(zip(words, words[1:], words[2:], strict=False))


def brute_force_matches(text: str | None) -> list[tuple[str, float]]:
    shingles, matches = make_shingles(text), []
    for name, notice in NOTICES:
        notice_shingles, window_size = set(make_shingles(notice)), int(
            len(make_shingles(notice)) * 1.25
        )
        max_overlap = max(
            (
                len(notice_shingles.intersection(shingles[n : n + window_size]))
                for n in range(len(shingles))
            ),
            default=0,
        )
        if 100 * max_overlap >= 80 * len(notice_shingles):
            matches.append((name, max_overlap / len(notice_shingles)))
    return sorted(matches)


def test_fuzzy_matches_at_any_offset_agree_with_brute_force(spark):
    texts = [
        f"{generate_text(n, n % 23)} {apply_random_edits(notice, n, n % 3)} {generate_text(-n, n % 5)}"
        for n, (_, notice) in enumerate(NOTICES * 7)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "Licensed under the "
        + generate_text(1, 30)
        + " the Apache License, Version 2.0",
    ]
    findings = collect_by_id(scan_licenses(documents(spark, texts)))
    actual = [
        sorted(
            (match["license"], match["containment"]) for match in findings[n]["matches"]
        )
        for n in range(len(texts))
    ]
    assert actual == [brute_force_matches(text) for text in texts]
    assert any(
        0.8 <= containment < 1 for matches in actual for _, containment in matches
    )


def test_each_notice_matches_only_its_own_license(spark):
    findings = collect_by_id(
        scan_licenses(
            documents(
                spark,
                [f"{generate_text(0, 9)}\n{notice.upper()}." for _, notice in NOTICES],
            )
        )
    )
    assert [findings[n]["licenses"] for n in range(len(NOTICES))] == [
        [name] for name, _ in NOTICES
    ]


def test_reports_byte_offsets_for_notice_at_end_of_long_text(spark):
    text = generate_text(0, 200_000) + " Released under\nthe MIT License."
    ((match,),) = [
        row["matches"] for row in records(scan_licenses(documents(spark, [text])))
    ]
    assert (
        text.encode()[match["start"] : match["end"]]
        == b"Released under\nthe MIT License"
    )


def test_corpus_findings_match_regex_search(spark, medium_data):
    phrases = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    findings = collect_by_id(license_findings(spark, medium_data))
    for doc_id, row in collect_by_id(
        spark.read.parquet(f"{medium_data}/documents.parquet")
    ).items():
        full_matches = {
            match["license"]
            for match in findings[doc_id]["matches"]
            if match["containment"] == 1
        }
        assert full_matches == {
            name
            for name, phrase in phrases.items()
            if re.search(rf"{phrase}\b", row["text"])
        }
    assert sum(row["has_license"] for row in findings.values()) > 10


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "All rights reserved.", None)] * 2
    rows += [(None, "all rights reserved " * 500, None), (2, "All rights", None)]
    findings_df = scan_licenses(
        with_clashing_columns(table(spark, rows), "matches")
    ).select("doc_id", "has_license")
    assert sort_rows(map(tuple, findings_df.collect())) == [
        (None, True),
        (1, True),
        (1, True),
        (2, False),
    ]
    assert scan_licenses(table(spark, [])).isEmpty()


@pytest.mark.parametrize("jaccard", [0.15, 0.5, 1.0])
def test_band_count_bounds_false_negative_rate(jaccard):
    config = MatchConfig()
    assert (1 - jaccard**config.band_rows) ** config.bands_for(
        jaccard
    ) <= config.miss_risk


def test_rejects_notice_shorter_than_one_shingle(spark):
    with pytest.raises(ConfigurationError):
        scan_licenses(table(spark, []), {"MIT": ["MIT License"]})
