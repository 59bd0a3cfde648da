import random
import re
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, connect_duckdb, sorted_tuples
from wardgate.llm.check_sql import BASE_QUALITY_MEASURES
from wardgate.llm.quality import assess_quality, filter_by_quality
from wardgate.llm.queries import quality_verdicts

# Synthetic low-quality lines, one per rule.
LOW_QUALITY_LINES = {
    "navigation": "Home | Products | About us | Contact.",
    "symbols": "Win$$$ big### prizes*** today.",
    "exclamations": "BUY!! THIS!! NOW!!",
    "boilerplate": "This site uses cookies to improve your visit.",
    "no_sentence": "Latest posts",
}


def reference_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "A ", "é#", "\n", "\r\n", " "], k=n))
        for n in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(0, 49),
        generate_text(0, 50),
        generate_text(1, 60_000) + " " + generate_text(1, 60_000),
    ]
    assessments = collect_by_id(assess_quality(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert reference_metrics(text).items() <= assessments[doc_id].items()


def test_corpus_metrics_match_reference_sql(spark, medium_data):
    expected = connect_duckdb(medium_data).sql(BASE_QUALITY_MEASURES).to_arrow_table()
    assert_same_rows(
        quality_verdicts(spark, medium_data).select(expected.column_names), expected
    )


def test_filter_decisions_agree_with_quality_labels(spark, large_data):
    labelled_df = quality_verdicts(spark, large_data).join(
        spark.read.parquet(f"{large_data}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(
        sorted_tuples(labelled_df.where("NOT base_failed").select("quality", "kept"))
    )
    assert confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]


def test_removes_failing_lines_and_rejects_documents_with_too_many_removed_words(spark):
    body = generate_text(0, 70)
    menu = " ".join(f"item{n}" for n in range(30))
    texts = [
        "\n".join([body, "", *LOW_QUALITY_LINES.values(), "She said “stop.”"]),
        f"{body}\n{menu}",
        f"{body}\n{menu} more",
    ]
    assessments = collect_by_id(assess_quality(documents(spark, texts)))
    assert assessments[0]["removed_lines"] == [
        {"line": n, "rule": rule} for n, rule in enumerate(LOW_QUALITY_LINES, 3)
    ]
    assert assessments[0]["clean_text"] == f"{body}\n\nShe said “stop.”"
    decisions = [
        (assessments[n]["n_lost_words"], assessments[n]["kept"]) for n in range(3)
    ]
    assert decisions == [(25, True), (30, True), (31, False)]


def test_navigation_rule_matches_breadcrumbs_but_not_sentences_with_slashes(spark):
    assessment = assess_quality(
        documents(spark, ["Home › News › What now?\nAnswer yes / no / maybe."])
    ).first()
    assert (assessment.clean_text, assessment.removed_lines[0].rule) == (
        "Answer yes / no / maybe.",
        "navigation",
    )


def test_filter_preserves_other_columns_and_duplicate_rows(spark):
    body = generate_text(0, 60)
    rows = [(1, f"Menu\n{body}", "web")] * 2 + [
        (None, body, None),
        (2, None, "web"),
        (3, "Too short.", "web"),
    ]
    clashing_columns = "kept", "words", "lines", "clean_text"
    expected_df = with_clashing_columns(
        table(spark, [(1, body, "web")] * 2 + [(None, body, None)]), *clashing_columns
    )
    assert_same_rows(
        filter_by_quality(with_clashing_columns(table(spark, rows), *clashing_columns)),
        expected_df,
    )
    assert filter_by_quality(table(spark, [])).isEmpty()


def test_plan_has_no_python_udfs_or_shuffles_and_splits_each_text_and_line_once(
    spark, small_data
):
    filtered_df = filter_by_quality(
        spark.read.parquet(f"{small_data}/documents.parquet")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    assert sorted(re.findall(r"split\((\w+)", plan)) == ["replace", "text"]
