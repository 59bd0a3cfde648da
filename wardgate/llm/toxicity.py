"""Toxicity classification with multiple-instance learning: score sentences using only document-level labels.

A sentence's score is a logistic function of its words and their stems. A document is toxic if any sentence is, so
its score is the noisy-OR 1 - (1 - leak) * product(1 - score), where the leak accounts for labels that no sentence
explains. Fitting this to document labels identifies the sentences responsible. Text is the model's only input.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgate import storage
from wardgate.errors import MissingInputError
from wardgate.execution import materialize, summarize
from wardgate.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    list_array,
    parent_indices,
    run_starts,
    slice_text_batches,
)
from wardgate.llm.frames import workspace
from wardgate.llm.words import WHITE_SPACE_AND_PUNCTUATION, Words
from wardgate.operators.rows import aggregate

_SENTENCE_DELIMITERS = b".!?\n"
_STEM_BYTES = (4, 5, 6, 7, 8)
_TEXT_BYTES_PER_COUNT = 4 * 2**20
_SENTENCES_TYPE = "array<struct<start: bigint, end: bigint, score: double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and size limits for the labelled sample, which is drawn by document id hash.

    Spark counts the sample's words and selects up to `max_features` features associated with toxic documents. Only
    their occurrences are collected to the driver for training. `sparsity` is the L1 penalty on the weights. Each step
    drops a `dropout` fraction of the sentences containing these features; otherwise one known insult would explain a
    label and rarer co-occurring terms would never be learned. `harmless_sentences` is a pseudo-count of non-toxic
    sentences, which prevents a document from scoring as toxic on length alone.
    """

    max_documents: int = 20_000
    max_text_bytes: int = 96 * 2**20
    max_features: int = 5000
    sparsity: float = 0.1
    dropout: float = 0.5
    harmless_sentences: int = 100_000
    steps: int = 400
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters. A sentence's log-odds are `bias` plus the `weights` of its `features` (sorted hashes)."""

    features: list[int]
    weights: list[float]
    bias: float
    leak_log_odds: float

    def save(self, spark: SparkSession, path: str) -> None:
        storage.replace_document(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        document = storage.read_json_document(spark, path)
        if document is None:
            raise MissingInputError(f"{path} holds no model")
        return cls(**document)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to `labels`, which has the columns `doc_id` and `toxic` (0 or 1).

    Null labels and labels without a matching document are ignored. An id with several labels is toxic if any of them
    is. Null texts have no sentences. If there are no labelled documents, the model scores every text near 0.
    """
    with workspace(docs.sparkSession):
        sample = _sample_labelled_docs(docs, labels, config)
        features, llr_scores = _select_toxic_features(sample, config.max_features)
        bags = sample.mapInArrow(
            lambda batches: _build_feature_bags(batches, features),
            "draw bigint, toxic boolean, sentences bigint, hit_sentences array<int>, hit_features array<int>",
        )
        return _fit(bags.toArrow().sort_by("draw"), features, llr_scores, config)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and `toxic_sentences` for each input row.

    `toxic_sentences` lists the sentences whose `score` meets the threshold, with `start` and `end` as zero-based UTF-8
    byte offsets. Null and empty texts get the leak probability, and duplicate rows get identical scores.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashIndex(np.array(model.features, np.uint64))
        weights = np.array(model.weights)
        for batch in slice_text_batches(batches):
            parsed = _Sentences(batch["text"])
            sent_ids, feature_ids = parsed.find(index)
            log_odds = model.bias + np.bincount(
                sent_ids, weights[feature_ids], len(parsed.owners)
            )
            hazards = np.bincount(
                parsed.owners, _softplus(log_odds), len(batch)
            ) + _softplus(model.leak_log_odds)
            spans = parsed.spans(_sigmoid(log_odds), sentence_threshold)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": -np.expm1(-hazards),
                    "toxic_sentences": spans,
                }
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(
        score_batches, f"doc_id bigint, score double, toxic_sentences {_SENTENCES_TYPE}"
    )


class _Sentences:
    """A batch of texts split into sentences. Sentence i belongs to text `owners[i]`."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words.of(texts, WHITE_SPACE_AND_PUNCTUATION)
        self.word_bounds = self.words.split_at(_SENTENCE_DELIMITERS)
        self.bounds = np.searchsorted(self.word_bounds, self.words.bounds)
        self.owners = parent_indices(self.bounds)

    def find(self, index: HashIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index for every occurrence of a feature in `index`."""
        positions, feature_ids = index.find(_extract_features(self.words).ravel())
        word_indices = positions % max(1, len(self.words.starts))
        return np.searchsorted(self.word_bounds, word_indices, "right") - 1, feature_ids

    def spans(self, scores: np.ndarray, threshold: float) -> pa.ListArray:
        selected = np.flatnonzero(scores >= threshold)
        text_starts = self.words.text_starts[self.owners[selected]]
        starts = self.words.starts[self.word_bounds[selected]] - text_starts
        ends = self.words.ends[self.word_bounds[selected + 1] - 1] - text_starts
        spans = pa.StructArray.from_arrays(
            [starts, ends, scores[selected]], ["start", "end", "score"]
        )
        return list_array(np.searchsorted(selected, self.bounds), spans)


def _extract_features(words: Words) -> np.ndarray:
    """Return one row of whole-word hashes and one row per stem length. Stems match unseen inflections."""
    return np.vstack([words.hashes(), *map(words.stem_hashes, _STEM_BYTES)])


def _softplus(log_odds: np.ndarray | float) -> np.ndarray:
    """Compute -log(1 - probability), which turns a noisy-OR into a sum."""
    return np.logaddexp(0, log_odds)


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return -np.expm1(-_softplus(log_odds))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    valid = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    hashed = aggregate(
        valid,
        ["doc_id", f"xxhash64({config.seed}L, doc_id) AS draw"],
        toxic="max(int(toxic)) > 0",
    )
    selected = F.broadcast(hashed.orderBy("draw").limit(config.max_documents))
    texts = aggregate(
        docs.select("doc_id", "text").join(selected, "doc_id"),
        ["draw", "toxic"],
        text="max(text)",
    )
    sample = materialize(
        texts.selectExpr("*", "coalesce(octet_length(text), 0) AS size"), "sample"
    )
    sizes = sample.select("draw", "size").toArrow().sort_by("draw")
    overflow_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > config.max_text_bytes
    ]
    return (
        sample.where(F.col("draw") < int(overflow_hashes[0]))
        if len(overflow_hashes)
        else sample
    )


def _select_toxic_features(
    sample: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of features overrepresented in toxic documents, and a score for each.

    The score is a log-likelihood ratio (LLR), using the toxic documents' share of all text as the base rate.
    """
    base_rate = (
        summarize(sample, share="(sum(IF(toxic, size, 0)) + 1) / (sum(size) + 2)")[
            "share"
        ]
        or 0.5
    )
    partial_counts = sample.mapInArrow(
        _count_document_frequencies, "feature bigint, toxic bigint, clean bigint"
    )
    counts = aggregate(
        partial_counts, ["feature"], toxic="sum(toxic)", clean="sum(clean)"
    )
    llr_expr = (
        f"toxic * ln(toxic / (toxic + clean) / {base_rate}D) "
        f"+ coalesce(clean * ln(clean / (toxic + clean) / {1 - base_rate}D), 0) AS evidence"
    )
    candidates = counts.where(
        f"toxic >= 2 AND toxic / (toxic + clean) > {(1 + base_rate) / 2}D"
    )
    top_k = (
        candidates.selectExpr("feature", llr_expr)
        .orderBy(F.desc("evidence"), "feature")
        .limit(limit)
        .toArrow()
    )
    features = top_k["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    return features[order], top_k["evidence"].to_numpy()[order]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents containing each feature, per batch."""
    for batch in slice_text_batches(batches, _TEXT_BYTES_PER_COUNT):
        words = Words.of(batch["text"], WHITE_SPACE_AND_PUNCTUATION)
        doc_indices = parent_indices(words.bounds)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for features in _extract_features(words):
            order = np.argsort(features, kind="stable")
            deduped_order = order[
                run_starts(features[order]) | run_starts(doc_indices[order])
            ]
            group_starts = np.flatnonzero(run_starts(features[deduped_order]))
            bounds = np.append(group_starts, len(deduped_order))
            toxic_counts = np.diff(
                lengths_to_offsets(is_toxic[doc_indices[deduped_order]])[bounds]
            )
            distinct = features[deduped_order[group_starts]].view(np.int64)
            yield pa.record_batch(
                {
                    "feature": distinct,
                    "toxic": toxic_counts,
                    "clean": np.diff(bounds) - toxic_counts,
                }
            )


def _build_feature_bags(
    batches: Iterator[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Build one bag per document, with its sentence count and its (sentence, feature) matches."""
    index = HashIndex(features)
    for batch in slice_text_batches(batches):
        parsed = _Sentences(batch["text"])
        sent_ids, feature_ids = parsed.find(index)
        order = np.argsort(sent_ids, kind="stable")
        sent_ids = sent_ids[order]
        feature_ids = feature_ids[order]
        bounds = np.searchsorted(sent_ids, parsed.bounds)
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "toxic": batch["toxic"],
                "sentences": np.diff(parsed.bounds),
                "hit_sentences": list_array(
                    bounds,
                    (sent_ids - parsed.bounds[parsed.owners[sent_ids]]).astype(
                        np.int32
                    ),
                ),
                "hit_features": list_array(bounds, feature_ids.astype(np.int32)),
            }
        )


def _fit(
    bags: pa.Table, features: np.ndarray, llr_scores: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Maximise the penalised likelihood with Adam. Weights are non-negative so that no word can offset a toxic one."""
    is_toxic = bags["toxic"].to_numpy()
    sentence_counts = bags["sentences"].to_numpy()
    hit_features = pc.list_flatten(bags["hit_features"]).to_numpy()
    hit_bags = parent_indices(
        lengths_to_offsets(pc.list_value_length(bags["hit_features"]).to_numpy())
    )
    is_new_sentence = run_starts(hit_bags) | run_starts(
        pc.list_flatten(bags["hit_sentences"]).to_numpy()
    )
    hit_sentences = np.cumsum(is_new_sentence) - 1
    sentence_bags = hit_bags[is_new_sentence]
    no_hit_counts = sentence_counts - np.bincount(sentence_bags, minlength=len(bags))
    rng = np.random.default_rng(config.seed)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, (bias, leak) = parameters[:-2], parameters[-2:]
        log_odds = bias + np.bincount(
            hit_sentences, weights[hit_features], len(sentence_bags)
        )
        mask = (rng.random(len(log_odds)) >= config.dropout) / (1 - config.dropout)
        hazards = np.bincount(
            sentence_bags, mask * _softplus(log_odds), len(bags)
        ) + no_hit_counts * _softplus(bias)
        bag_grad = 1 + is_toxic / np.expm1(-hazards - _softplus(leak))
        sentence_grad = bag_grad[sentence_bags] * mask * _sigmoid(log_odds)
        weight_grad = (
            np.bincount(hit_features, sentence_grad[hit_sentences], len(weights))
            + config.sparsity
        )
        bias_grad = sentence_grad.sum() + (
            bag_grad @ no_hit_counts + config.harmless_sentences
        ) * _sigmoid(bias)
        return np.append(weight_grad, [bias_grad, bag_grad.sum() * _sigmoid(leak)])

    parameters = np.append(np.minimum(llr_scores, 8) / 4, [-8.0, -4.0])
    mean = np.zeros_like(parameters)
    mean_square = np.zeros_like(parameters)
    for step in range(1, config.steps + 1):
        grad = compute_gradient(parameters)
        mean = 0.9 * mean + 0.1 * grad
        mean_square = 0.99 * mean_square + 0.01 * grad**2
        learning_rate = 0.3 * (1 - step / (config.steps + 1))
        parameters -= (
            learning_rate
            * mean
            / (1 - 0.9**step)
            / (np.sqrt(mean_square / (1 - 0.99**step)) + 1e-8)
        )
        parameters[:-2] = parameters[:-2].clip(min=0)
    nonzero = np.flatnonzero(parameters[:-2])
    return ToxicityModel(
        features[nonzero].tolist(),
        parameters[nonzero].tolist(),
        *parameters[-2:].tolist(),
    )
