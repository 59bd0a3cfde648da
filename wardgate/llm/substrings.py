"""Remove duplicate lines and passages from a corpus by hashing normalised text units.

Each text is split into units, which are grouped by digest across the corpus. The first occurrence is kept; later
occurrences are removed and their offsets in the original text are recorded.

Line or paragraph units alone would miss a passage embedded in the middle of a line, so word windows selected by
winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) are also used as units. Selection depends only on nearby
words, so every copy of a passage yields the same units regardless of its position. Winnowed windows locate a
duplicate passage but not its boundaries, so a second pass compares every window around each match.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardgate.errors import ConfigurationError
from wardgate.execution import materialize
from wardgate.functions.sql import let
from wardgate.llm.arrays import (
    parent_indices,
    concat_ranges,
    run_starts,
    slice_text_batches,
)
from wardgate.llm.frames import flatten_document, workspace, wrapped
from wardgate.llm.words import Words, hash_spans
from wardgate.operators.rows import aggregate

_UNIT_SCHEMA = "digest bigint, rank bigint, document_key bigint, start int, end int, words int, seen_nearby boolean"
_LOCAL_DEDUP_BATCH_BYTES = 32 * 2**20
# Use smaller batches in the second pass, where every word can start a window.
_HIT_WINDOW_BATCH_BYTES = 4 * 2**20
_LAST_RANK = 2**63 - 1


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Defines the text units to compare. Matching ignores case and the type and amount of whitespace.

    Each line or paragraph with at least one word is a unit, as is any whole text shorter than `passage_words`. Units
    of up to `chance_words` words can repeat by chance, so they count as duplicates only at `common_count` occurrences
    in the corpus; longer units need two. Passage units are windows of `window_words` words. A duplicate passage of at
    least `passage_words` words is guaranteed to be removed in full.
    """

    kind: Literal["line", "paragraph"] = "line"
    chance_words: int = 3
    window_words: int = 40
    passage_words: int = 50
    common_count: int = 10

    def __post_init__(self) -> None:
        if (
            self.kind not in ("line", "paragraph")
            or self.chance_words < 0
            or self.common_count < 2
        ):
            raise ConfigurationError(f"Unsupported {self}")
        if not self.chance_words < self.window_words <= self.passage_words:
            raise ConfigurationError(
                "A window must have more words than repeat by chance, and no more than a passage"
            )


def deduplicate_substrings(
    docs: DataFrame,
    units: SubstringDedupConfig = SubstringDedupConfig(),
    rank: str = "doc_id",
) -> DataFrame:
    """Return every row with duplicate units removed from `text` and their offsets in `removed_spans`.

    The first occurrence is kept, ordered by `rank` (an integer expression, nulls last) and by position within a text.
    Rank ties are broken by a hash; rows with the same rank, id and text count as one document and get the same result.
    Each span has a `start` and an `end`, as zero-based UTF-8 byte offsets into the original text. Spans are sorted and
    are never overlapping or adjacent. Whitespace after a span is also removed, unless it ends a line that still has
    words. Null and empty texts are unchanged. The input is scanned three times, so materialize a computed input first.
    """
    rank_exprs = [
        f"coalesce(bigint({rank}), {_LAST_RANK}) AS rank",
        f"xxhash64({rank}, doc_id, text) AS document_key",
    ]
    with workspace(docs.sparkSession):
        texts = docs.selectExpr(*rank_exprs, "text")
        duplicates = materialize(
            _find_duplicate_units(
                texts, _extract_units, _LOCAL_DEDUP_BATCH_BYTES, units
            ),
            "units",
        )
        hits = _merge_spans(duplicates.where(f"words = {units.window_words}"))
        with_hits = materialize(
            texts.join(hits.hint("shuffle_hash"), "document_key"), "hits"
        )
        window_duplicates = _find_duplicate_units(
            with_hits, _windows_around_hits, _HIT_WINDOW_BATCH_BYTES, units
        )
        later_occurrences = duplicates.unionByName(window_duplicates).where("is_later")
        spans = materialize(_merge_spans(later_occurrences), "repeats", lasting=True)
    # The spans table grows with the corpus, so never broadcast it. A shuffle hash join avoids sorting the texts.
    joined = wrapped(docs, rank_exprs[1]).join(
        spans.hint("shuffle_hash"), "document_key", "left"
    )
    return flatten_document(
        joined,
        text=f"IF(spans IS NULL, document.text, {_remove_spans('document.text', 'spans')})",
        removed_spans="coalesce(spans, array())",
    )


def _find_units(
    batches: Iterator[pa.RecordBatch],
    divide: Callable[..., pa.RecordBatch],
    text_bytes: int,
    units: SubstringDedupConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield all units, setting `seen_nearby` where earlier occurrences in the batch meet the duplicate threshold."""
    for batch in slice_text_batches(batches, text_bytes):
        unit_batch = pa.concat_batches(
            [divide(chunk, units) for chunk in slice_text_batches([batch])]
        )
        sorted_units = unit_batch.sort_by(
            [
                (name, "ascending")
                for name in ("digest", "rank", "document_key", "start")
            ]
        )
        new_digest, new_document, new_start = (
            run_starts(sorted_units[name].to_numpy())
            for name in ("digest", "document_key", "start")
        )
        is_distinct = new_digest | new_document | new_start
        distinct = sorted_units.filter(is_distinct)
        row_indices = np.arange(is_distinct.sum())
        prior_counts = row_indices - np.maximum.accumulate(
            row_indices * new_digest[is_distinct]
        )
        thresholds = np.where(
            distinct["words"].to_numpy() > units.chance_words, 2, units.common_count
        )
        yield distinct.append_column(
            "seen_nearby", pa.array(prior_counts >= thresholds)
        ).sort_by("document_key")


def _extract_units(
    batch: pa.RecordBatch, units: SubstringDedupConfig
) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    hashes = Words.of(_lower_case(batch["text"])).hashes()
    block_bounds = (
        _paragraph_bounds(words) if units.kind == "paragraph" else words.split_at(b"\n")
    )
    window_starts = _winnowed_windows(words, hashes, units)
    short_rows = np.flatnonzero(
        (words.counts > 0) & (words.counts < units.passage_words)
    )
    starts = np.concatenate(
        [block_bounds[:-1], words.bounds[short_rows], window_starts]
    )
    ends = np.concatenate(
        [
            block_bounds[1:],
            words.bounds[short_rows + 1],
            window_starts + units.window_words,
        ]
    )
    return _build_unit_batch(batch, words, hashes, starts, ends)


def _windows_around_hits(
    batch: pa.RecordBatch, units: SubstringDedupConfig
) -> pa.RecordBatch:
    """Return every window that could share a passage with one of the duplicate windows in `spans`.

    All copies of a passage contain the same winnowed window, so the result covers every copy, including the first.
    """
    words = Words.of(batch["text"])
    hashes = Words.of(_lower_case(batch["text"])).hashes()
    width = units.window_words
    margin = units.passage_words - units.window_words
    spans = batch["spans"].flatten()
    rows = pc.list_parent_indices(batch["spans"]).to_numpy()
    low, high = (
        np.searchsorted(
            words.starts, words.text_starts[rows] + spans.field(name).to_numpy()
        )
        for name in ("start", "end")
    )
    low = np.maximum(low - margin, words.bounds[rows])
    high = np.minimum(high + margin, words.bounds[rows + 1])
    starts = concat_ranges(low, high - low - width + 1)
    return _build_unit_batch(batch, words, hashes, starts, starts + width)


def _build_unit_batch(
    batch: pa.RecordBatch,
    words: Words,
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    rows = parent_indices(words.bounds)[starts]
    return pa.record_batch(
        {
            "digest": hash_spans(hashes, starts, ends).view(np.int64),
            "rank": batch["rank"].take(rows),
            "document_key": batch["document_key"].take(rows),
            "start": (words.starts[starts] - words.text_starts[rows]).astype(np.int32),
            "end": (words.ends[ends - 1] - words.text_starts[rows]).astype(np.int32),
            "words": (ends - starts).astype(np.int32),
        }
    )


def _lower_case(texts: pa.Array) -> pa.Array:
    """Lowercase the texts, first replacing invalid UTF-8 with U+FFFD, which preserves word boundaries."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array(
            [
                text.decode(errors="replace")
                for text in texts.fill_null("").cast(pa.binary()).to_pylist()
            ]
        )
    return pc.utf8_lower(texts)


def _paragraph_bounds(words: Words) -> np.ndarray:
    """Return paragraph boundaries as word indices. A word preceded by two or more newlines starts a paragraph."""
    next_word = np.searchsorted(
        words.starts,
        np.flatnonzero(np.frombuffer(words.content, np.uint8) == ord("\n")),
    )
    return np.union1d(next_word[~run_starts(next_word)], words.bounds)


def _winnowed_windows(
    words: Words, hashes: np.ndarray, units: SubstringDedupConfig
) -> np.ndarray:
    """Return the starting word index of each window with the minimum digest in some passage, including ties."""
    width = units.window_words
    margin = units.passage_words - units.window_words
    window_counts = np.where(
        words.counts >= units.passage_words, words.counts - width + 1, 0
    )
    starts = concat_ranges(words.bounds[:-1], window_counts)
    if not len(starts):
        return starts
    digests = hash_spans(hashes, starts, starts + width)
    n_passages = len(starts) - margin
    within_one_text = starts[margin:] - starts[:n_passages] == margin
    min_digests = digests[:n_passages].copy()
    for shift in range(1, margin + 1):
        np.minimum(min_digests, digests[shift : shift + n_passages], out=min_digests)
    selected = np.zeros(len(starts), bool)
    for shift in range(margin + 1):
        selected[shift : shift + n_passages] |= within_one_text & (
            digests[shift : shift + n_passages] == min_digests
        )
    return starts[selected]


def _find_duplicate_units(
    texts: DataFrame,
    divide: Callable[..., pa.RecordBatch],
    text_bytes: int,
    units: SubstringDedupConfig,
) -> DataFrame:
    """Return all occurrences of duplicate units produced by `divide`, setting `is_later` on all but the first.

    Units flagged `seen_nearby` are known duplicates and are salted to avoid skew, so each digest's window partition
    has only a few rows per batch of texts.
    """
    units_df = texts.mapInArrow(
        partial(_find_units, divide=divide, text_bytes=text_bytes, units=units),
        _UNIT_SCHEMA,
    )
    salted = units_df.selectExpr(
        "*", "IF(seen_nearby, hash(document_key, start), NULL) AS salt"
    )
    partition_by = "PARTITION BY digest, salt"
    ranked = salted.selectExpr(
        "*",
        f"dense_rank() OVER ({partition_by} ORDER BY rank, document_key, start) AS place",
    )
    counted = ranked.selectExpr("*", f"max(place) OVER ({partition_by}) AS occurrences")
    threshold = f"IF(words > {units.chance_words}, 2, {units.common_count})"
    duplicates = counted.where(f"seen_nearby OR occurrences >= {threshold}")
    return duplicates.selectExpr(
        "document_key", "start", "end", "words", "seen_nearby OR place > 1 AS is_later"
    )


def _merge_spans(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping duplicates into `spans`, returning one row per document."""
    window_spec = "OVER (PARTITION BY document_key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    new_span_expr = f"IF(start <= max(end) {window_spec.format('1 PRECEDING')}, NULL, start) AS opens"
    with_span_start = duplicates.selectExpr("*", new_span_expr).selectExpr(
        "document_key",
        f"max(opens) {window_spec.format('CURRENT ROW')} AS span_start",
        "end",
    )
    merged = aggregate(
        with_span_start, ["document_key", "span_start AS start"], end="max(end)"
    )
    return aggregate(
        merged, ["document_key"], spans="sort_array(collect_list(struct(start, end)))"
    )


def _remove_spans(text: str, spans: str) -> str:
    retained = (
        f"zip_with(array_prepend({spans}.end, 0), array_append({spans}.start, length(utf8)), "
        "(kept_from, kept_to) -> string(substring(utf8, kept_from + 1, kept_to - kept_from)))"
    )
    whitespace = r"' \t\r\n\u000B\u000C'"
    # Only parts containing a word or a line break affect how the next part is trimmed.
    parts = f"filter({let('utf8', f'binary({text})', retained)}, (part, i) -> i = 0 OR ltrim(' \\t', part) != '')"
    at_line_start = r"right(rtrim(' \t', parts[i - 1]), 1) IN ('', '\n')"
    trimmed = f"CASE WHEN i = 0 THEN part WHEN {at_line_start} THEN ltrim({whitespace}, part) "
    trimmed += r"ELSE ltrim(' \t', part) END"
    return let(
        "parts", parts, f"concat_ws('', transform(parts, (part, i) -> {trimmed}))"
    )
