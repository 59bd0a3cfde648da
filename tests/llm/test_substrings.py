from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows
from wardgate.llm.queries import texts_without_repeats
from wardgate.llm.substrings import SubstringDedupConfig, deduplicate_substrings

LINE = generate_text("line", 25)


def cleaned(spark, texts, *args, **kwargs) -> list[str | None]:
    rows = collect_by_id(
        deduplicate_substrings(documents(spark, texts), *args, **kwargs)
    )
    return [rows[n]["text"] for n in range(len(texts))]


def test_removes_duplicate_lines_ignoring_case_and_whitespace(spark):
    texts = [
        f"Title\n{LINE}\nShort and common.",
        f"Éclair\n  {LINE.upper().replace(' ', '  ')}\r\nShort and common.",
        f"{LINE}\n{LINE}\nEnd",
        LINE,
        f"{generate_text(1, 20)}\nmiddle\n{generate_text(1, 20)}",
        f"{generate_text(2, 19)}\n{generate_text(2, 19)}",
    ]
    expected = [
        texts[0],
        "Éclair\n  Short and common.",
        "End",
        "",
        f"{generate_text(1, 20)}\nmiddle\n",
        f"{generate_text(2, 19)}\n",
    ]
    assert cleaned(spark, texts) == expected


def test_removes_short_duplicate_headers_and_footers(spark):
    header = generate_text("header", 9)
    footer = generate_text("footer", 4)
    texts = [f"{header}\n{generate_text(n, 12)}\n{footer}" for n in range(2)]
    assert cleaned(spark, texts) == [texts[0], f"{generate_text(1, 12)}\n"]


@pytest.mark.parametrize("batch_rows", ["1", "1000"])
def test_removes_very_short_lines_at_corpus_frequency_threshold(
    spark, setting, many_partitions, batch_rows
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    lines = ["Menu"] * 25 + ["Back to top"] * 10 + ["So it is."] * 9
    rows = [
        (n, f"{line}\n{generate_text(n, 8)}", "web") for n, line in enumerate(lines)
    ]
    expected = [
        (n, text if n in (0, 25) or n >= 35 else generate_text(n, 8), "web")
        for n, text, _ in rows
    ]
    # A duplicate row counts as the same document, so its line stays below the threshold of ten.
    result = deduplicate_substrings(table(spark, rows[-1:] + rows)).drop(
        "removed_spans"
    )
    assert_same_rows(result, table(spark, expected[-1:] + expected))


def test_removed_spans_are_byte_offsets_into_original_text(spark):
    text = f"Ünïcödé 😀\n{LINE}\nbetween\n{LINE}"
    spans = collect_by_id(deduplicate_substrings(documents(spark, [LINE, text])))[1][
        "removed_spans"
    ]
    assert [text.encode()[span["start"] : span["end"]].decode() for span in spans] == [
        LINE,
        LINE,
    ]


def test_removes_entire_duplicate_passage_within_line(spark, many_partitions):
    passages = [
        generate_text(f"passage {n}", 50 + 3 * n, sentence_words=1000)
        for n in range(12)
    ]
    doc_parts = [
        (
            generate_text(n, 1 + n % 31),
            passages[n % 12],
            generate_text(-n - 1, 1 + n % 17),
        )
        for n in range(240)
    ]
    results = cleaned(spark, [" ".join(parts) for parts in doc_parts])
    assert results[:12] == [" ".join(parts) for parts in doc_parts[:12]]
    assert results[12:] == [
        f"{prefix} {suffix}" for prefix, _, suffix in doc_parts[12:]
    ]


def test_removes_longest_match_with_any_earlier_document(spark):
    prefix = generate_text("head", 7)
    passage = generate_text("core", 50)
    suffix = generate_text("tail", 7)
    texts = [
        passage,
        f"a {prefix} {passage} {suffix} b",
        f"c {prefix} {passage} {suffix} d",
    ]
    assert cleaned(spark, texts) == [passage, f"a {prefix} {suffix} b", "c d"]


def test_exact_duplicate_documents_become_empty(spark):
    texts = [f"Part {n}\n{generate_text(n, n)}\nEnd {n}" for n in range(1, 80)]
    assert cleaned(spark, texts * 2) == texts + [""] * len(texts)


def test_paragraph_mode_ignores_line_breaks(spark):
    texts = [f"Intro\n\n{LINE}", LINE.replace(". ", ".\n") + "\n \nRest"]
    assert cleaned(spark, texts) == texts
    assert cleaned(spark, texts, SubstringDedupConfig(kind="paragraph")) == [
        texts[0],
        "Rest",
    ]


def test_rank_determines_retained_occurrence(spark):
    assert cleaned(spark, [LINE] * 3, rank="-doc_id") == ["", "", LINE]
    assert sorted(cleaned(spark, [LINE] * 3, rank="0")) == ["", "", LINE]


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = generate_text(0, 100_000)
    results = cleaned(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            long_text,
            f"{long_text}\nnew",
            "echo " * 5000,
        ],
    )
    assert results[:-1] == [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        "",
        "",
        *EDGE_CASE_TEXTS[6:],
        long_text,
        "new",
    ]
    assert results[-1].split() == ["echo"]


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark):
    rows = [
        (None, LINE, "a"),
        (1, LINE, "b"),
        (1, LINE, "b"),
        (2, f"x\n{LINE}", None),
        (2, generate_text(2, 30), None),
    ]
    expected = [(None, "", "a"), *rows[1:3], (2, "x\n", None), rows[4]]
    result = deduplicate_substrings(
        with_clashing_columns(table(spark, rows), "spans", "parts", "removed_spans")
    )
    assert_same_rows(
        result.drop("removed_spans"),
        with_clashing_columns(table(spark, expected), "spans", "parts"),
    )
    assert deduplicate_substrings(table(spark, [])).isEmpty()


def test_corpus_dedup_removes_all_long_duplicates_and_preserves_unique_text(
    spark, medium_data
):
    results = collect_by_id(texts_without_repeats(spark, medium_data))
    seen_windows = {20: set(), 50: set()}
    docs = collect_by_id(spark.read.parquet(f"{medium_data}/documents.parquet"))
    lines = {
        n: [tuple(split_words(line)) for line in row["text"].lower().split("\n")]
        for n, row in docs.items()
    }
    line_counts = Counter(line for doc_lines in lines.values() for line in doc_lines)
    seen_lines = set()
    for doc_id, row in sorted(docs.items()):
        duplicate_line_positions, start = set(), 0
        for line in lines[doc_id]:
            if line in seen_lines and (len(line) > 3 or line_counts[line] >= 10):
                duplicate_line_positions.update(range(start, start + len(line)))
            seen_lines.add(line)
            start += len(line)
        words, duplicate_positions = split_words(row["text"].lower()), {
            20: set(),
            50: set(),
        }
        for width, window_hashes in seen_windows.items():
            for start in range(len(words) - width + 1):
                window_hash = hash(tuple(words[start : start + width]))
                if window_hash in window_hashes:
                    duplicate_positions[width].update(range(start, start + width))
                window_hashes.add(window_hash)
        content, removed_positions = row["text"].encode(), set()
        for span in results[doc_id]["removed_spans"]:
            removed_positions.update(
                range(
                    len(content[: span["start"]].split()),
                    len(content[: span["end"]].split()),
                )
            )
        assert (
            duplicate_positions[50] | duplicate_line_positions
            <= removed_positions
            <= duplicate_positions[20] | duplicate_line_positions
        )
        assert split_words(results[doc_id]["text"].lower()) == [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
    assert sum(row["has_repeats"] for row in results.values()) > 50
