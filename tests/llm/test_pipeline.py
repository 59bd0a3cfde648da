from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.llm.test_packing import assert_gapless, encode_text
from tests.support import records
from wardgate.execution import materialize

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_produces_expected_output(spark):
    base_text = generate_text("base", 300)
    passage = generate_text("passage", 80)
    injected_texts = {
        100: base_text,
        101: apply_random_edits(base_text, 0, 2),
        102: f"Home | About | Contact\n{base_text}",
        103: f"{generate_text(103, 60)} {passage}",
        104: f"{generate_text(104, 60)} {passage} {generate_text(-104, 60)}",
        105: "BUY!! " + "!! ".join(generate_text(105, 80).split()),
        106: f"{base_text}\n{generate_text(0, 80)}",
    }
    texts = (
        {n: generate_text(n, 80) for n in range(40)}
        | injected_texts
        | dict(enumerate(EDGE_CASE_TEXTS, 200))
    )
    rows = [
        (n, text, None, "rare" if n < 4 else "bulk", len(text or ""))
        for n, text in texts.items()
    ]
    docs = with_clashing_columns(
        table(spark, rows + rows[:1], SCHEMA), "kept", "removed_spans", "copies"
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""), name)
        stage_outputs.append(records(docs))
    filtered, doc_deduped, substring_deduped, mixed, chunks = stage_outputs

    assert {row["doc_id"] for row in filtered} == {
        *range(40),
        100,
        101,
        102,
        103,
        104,
        106,
    }
    assert sorted(row["doc_id"] for row in doc_deduped) == [
        *range(40),
        100,
        103,
        104,
        106,
    ]
    assert sorted(row["doc_id"] for row in substring_deduped) == [
        *range(40),
        100,
        103,
        104,
    ]
    assert [
        row["doc_id"]
        for row in substring_deduped
        if row["text"] != texts[row["doc_id"]]
    ] == [104]
    assert [row["doc_id"] for row in substring_deduped if passage in row["text"]] == [
        103
    ]
    assert all(
        row["n_chars"] == len(row["text"]) for row in filtered + substring_deduped
    )
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert [copy_counts[n] for n in range(4)] == [3] * 4 and len(copy_counts) < len(
        substring_deduped
    )
    assert sum(chunk["length"] for chunk in chunks) == sum(
        len(encode_text(row["text"])) + 1 for row in mixed
    )
    assert_gapless(chunks, 1024)


def test_pipeline_runs_end_to_end(spark, small_data):
    chunks = records(corpus_pipeline.run(spark, small_data))
    assert sum(chunk["length"] for chunk in chunks) > 0.95 * 1024 * assert_gapless(
        chunks, 1024
    )


def test_pipeline_handles_empty_corpus(spark, out):
    table(spark, [], SCHEMA).write.parquet(f"{out}/documents.parquet")
    assert corpus_pipeline.run(spark, out).isEmpty()


def test_pipeline_handles_invalid_utf8(spark, out):
    # Prefix each text with synthetic bytes that are not valid UTF-8.
    rows = [
        (
            n,
            b"\xe9 \xff "
            + f"{generate_text(n, 90)}\n{generate_text('line', 25)}".encode(),
            "en",
            "web",
            0,
        )
        for n in range(2)
    ]
    docs = table(spark, rows, SCHEMA.replace("text string", "text binary"))
    docs.withColumn("text", docs["text"].cast("string")).write.parquet(
        f"{out}/documents.parquet"
    )
    token_counts = {
        chunk["doc_id"]: chunk["doc_tokens"]
        for chunk in records(corpus_pipeline.run(spark, out))
    }
    expected_texts = [
        rows[0][1].decode(errors="replace"),
        f"\ufffd \ufffd {generate_text(1, 90)}\n",
    ]
    assert token_counts == {
        doc_id: len(encode_text(text)) + 1 for doc_id, text in enumerate(expected_texts)
    }
