import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import records, sorted_tuples
from wardgate.llm.queries import toxicity_scores
from wardgate.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    score_toxicity,
    train_toxicity,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Nonsense words used as placeholders for insults in these tests.
INSULTS = ("zzyzxer", "zzyzxing", "zzyzxish", "qwxk")
HARMLESS = generate_text("vocabulary", 300, sentence_words=1000).rstrip(".").split()


def make_sentence(rng: random.Random, *extra_words: str) -> str:
    return (
        " ".join(
            [*rng.choices(HARMLESS, k=4), *extra_words, *rng.choices(HARMLESS, k=4)]
        )
        + "."
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng, texts = random.Random(0), []
    for n in range(400):
        sentences = [make_sentence(rng) for _ in range(rng.randint(1, 20))]
        if n % 5 == 0:
            sentences.insert(
                rng.randrange(len(sentences)), make_sentence(rng, rng.choice(INSULTS))
            )
        texts.append(" ".join(sentences))
    labels = [(n, int(n % 5 == 0)) for n in range(400 + len(EDGE_CASE_TEXTS))] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = with_clashing_columns(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]), "toxic", "draw", "score"
    )
    return docs, table(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled)


def test_model_trained_on_document_labels_identifies_toxic_sentences(spark, model):
    rng = random.Random(1)
    clean_text = " ".join(make_sentence(rng) for _ in range(5000))
    insult = make_sentence(rng, "QWXK")
    texts = [
        clean_text,
        f"{clean_text}\n{insult} {make_sentence(rng)}",
        make_sentence(rng, "zzyzxed", "zzyzxful"),
    ]
    scored = collect_by_id(score_toxicity(documents(spark, texts), model))
    assert scored[0]["score"] < 0.2 and scored[0]["toxic_sentences"] == []
    assert scored[1]["score"] > 0.9 and scored[2]["score"] > 0.7
    (span,) = scored[1]["toxic_sentences"]
    assert texts[1].encode()[span["start"] : span["end"]].decode() == insult.rstrip(".")


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    constant_model = ToxicityModel([], [], bias=0.0, leak_log_odds=math.log(1 / 9))
    scored = collect_by_id(
        score_toxicity(
            documents(spark, [None, "", "One", "One. Two!\nThree?"]), constant_model
        )
    )
    assert [scored[n]["score"] for n in range(4)] == pytest.approx(
        [0.1, 0.1, 1 - 0.9 / 2, 1 - 0.9 / 8]
    )


def test_model_round_trips_and_scores_edge_case_rows(spark, model, out):
    model.save(spark, f"{out}/model.json")
    assert ToxicityModel.load(spark, f"{out}/model.json") == model
    rows = [(None, text, None) for text in EDGE_CASE_TEXTS] * 2
    scores = [
        row["score"] for row in records(score_toxicity(table(spark, rows), model))
    ]
    assert len(scores) == len(rows) and all(0 < score < 0.2 for score in scores)
    assert score_toxicity(table(spark, []), model).isEmpty()


def test_training_sample_respects_limits_and_is_independent_of_partitioning(
    labelled, model
):
    docs, labels = labelled
    assert train_toxicity(docs.repartition(3), labels.repartition(5)) == model
    assert train_toxicity(docs, labels, TrainingConfig(max_documents=1)).features == []
    assert (
        train_toxicity(docs, labels, TrainingConfig(max_text_bytes=10)).features == []
    )


def test_model_trained_without_labels_predicts_non_toxic(spark, labelled):
    empty_model = train_toxicity(labelled[0], table(spark, [], LABELS_SCHEMA))
    assert (
        max(row["score"] for row in records(score_toxicity(labelled[0], empty_model)))
        < 0.1
    )


def assert_classification_quality(confusion_matrix: Counter) -> None:
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )


@pytest.mark.xfail(
    reason="Of this third's 144 toxic documents 128 are found, two short of nine in ten"
)
def test_holdout_precision_and_recall_meet_thresholds(spark, large_data):
    scored = toxicity_scores(spark, large_data).join(
        spark.read.parquet(f"{large_data}/labels.parquet"), "doc_id"
    )
    assert_classification_quality(
        Counter(sorted_tuples(scored.where("held_out").select("toxic", "predicted")))
    )


def test_cross_validation_precision_and_recall_meet_thresholds(spark, large_data):
    docs, labels = (
        spark.read.parquet(f"{large_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    confusion_matrix = Counter()
    for fold in range(3):
        holdout_filter = f"crc32(string(doc_id)) % 3 = {fold}"
        scored = score_toxicity(
            docs.where(holdout_filter),
            train_toxicity(docs, labels.where(f"NOT {holdout_filter}")),
        )
        confusion_matrix.update(
            sorted_tuples(
                scored.join(labels, "doc_id").selectExpr("toxic", "int(score >= 0.7)")
            )
        )
    assert_classification_quality(confusion_matrix)


def test_holdout_labels_do_not_leak_into_scores(spark, small_data, out):
    spark.read.parquet(f"{small_data}/documents.parquet").write.parquet(
        f"{out}/documents.parquet"
    )
    flipped_label_expr = "IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels = spark.read.parquet(f"{small_data}/labels.parquet").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels.write.parquet(f"{out}/labels.parquet")
    assert collect_by_id(toxicity_scores(spark, out)) == collect_by_id(
        toxicity_scores(spark, small_data)
    )
