"""License notice detection using MinHash LSH over sliding windows, verified by shingle containment.

A notice is a small part of a document, so each template is compared with windows of similar length. Templates are
grouped by length. Windows overlap so that every match falls entirely within one window, which gives a lower bound on
its Jaccard similarity to the template. Each group uses enough bands to meet the false negative rate at that bound.

Each task builds its own template index, so the corpus is scanned once with no shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardgate.errors import ConfigurationError
from wardgate.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_text_batches,
)
from wardgate.llm.license_notices import LICENSE_NOTICES
from wardgate.llm.words import WHITE_SPACE_AND_PUNCTUATION, Words

_MATCH_FIELDS = {
    "license": pa.string(),
    "containment": pa.float64(),
    "start": pa.int64(),
    "end": pa.int64(),
}
_MATCHES_TYPE = (
    "array<struct<license: string, containment: double, start: bigint, end: bigint>>"
)
_WINDOWS_PER_BATCH = 256


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching license templates.

    A template matches when `percent` percent of its shingles occur within a span of `stretch` times its length.
    Each shingle has `shingle_words` words, with ASCII punctuation removed and ASCII letters lowercased. Each LSH
    band has `band_rows` hashes, and `miss_risk` is the maximum false negative probability for the weakest match.
    """

    percent: int = 80
    stretch: float = 1.25
    shingle_words: int = 3
    band_rows: int = 2
    miss_risk: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and self.stretch >= 1 and 0 < self.miss_risk < 1
        ):
            raise ConfigurationError(f"Unsupported {self}")

    def bands_for(self, jaccard: float) -> int:
        """Return the number of bands needed to keep the false negative rate within `miss_risk` at this similarity."""
        collision_prob = jaccard**self.band_rows
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_risk) / math.log1p(-collision_prob))
        )


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = LICENSE_NOTICES,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Scan for license notices, returning `doc_id`, `has_license`, `licenses` and `matches` for each input row.

    A match is a template's best-scoring span in the text, with its `license`, `containment`, and zero-based `start`
    and `end` UTF-8 byte offsets. Related licenses share wording, so the sorted `licenses` array excludes matches
    that overlap a higher-scoring one. Null or empty text has no matches, and duplicate rows get identical results.
    """
    templates = [
        _Template(name, text, config)
        for name, texts in notices.items()
        for text in texts
    ]
    templates.sort(key=lambda template: template.span)
    by_length = groupby(templates, lambda template: template.span.bit_length())
    template_groups = [list(group) for _, group in by_length]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [_BandIndex(group, config) for group in template_groups]
        for batch in slice_text_batches(batches):
            matches = _find_matches(batch["text"], indexes, config.shingle_words)
            yield batch.select(["doc_id"]).append_column("matches", matches)

    scanned = docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        scan_partition, f"doc_id bigint, matches {_MATCHES_TYPE}"
    )
    overlaps = "rival.start < it.end AND it.start < rival.end"
    has_better_match = (
        f"exists(matches, rival -> rival.containment > it.containment AND {overlaps})"
    )
    licenses = f"array_sort(array_distinct(filter(matches, it -> NOT {has_better_match}).license))"
    return scanned.selectExpr(
        "doc_id",
        "size(matches) > 0 AS has_license",
        f"{licenses} AS licenses",
        "matches",
    )


class _Template:
    def __init__(self, name: str, text: str, config: MatchConfig) -> None:
        words = Words.of(pa.array([text]), WHITE_SPACE_AND_PUNCTUATION)
        if len(words.starts) < config.shingle_words:
            raise ConfigurationError(
                f"Notice {text!r} of {name} is shorter than a shingle"
            )
        shingles, _ = words.shingles(config.shingle_words)
        self.name = name
        self.shingles = np.unique(shingles)
        self.span = int(len(shingles) * config.stretch)
        self.needed = -(-len(self.shingles) * config.percent // 100)

    def best_place(self, shingles: np.ndarray) -> tuple[int, int, int]:
        """Return (count, first position, last position) for the span with the most distinct template shingles."""
        shingle_ids = np.searchsorted(self.shingles, shingles).clip(
            max=len(self.shingles) - 1
        )
        positions = np.flatnonzero(self.shingles[shingle_ids] == shingles)
        hits = list(
            zip(positions.tolist(), shingle_ids[positions].tolist(), strict=True)
        )
        best = (0, 0, 0)
        window_counts = Counter()
        left = 0
        for position, shingle_id in hits:
            window_counts[shingle_id] += 1
            while (
                hits[left][0] <= position - self.span
                or window_counts[hits[left][1]] > 1
            ):
                window_counts -= {hits[left][1]: 1}
                left += 1
            if len(window_counts) > best[0]:
                best = len(window_counts), hits[left][0], position
        return best


class _BandIndex:
    """MinHash LSH index over templates of similar length, with a sliding window sized to fit them."""

    def __init__(self, templates: list[_Template], config: MatchConfig) -> None:
        self._templates = templates
        max_span = max(template.span for template in templates)
        self._stride = max(1, max_span // 2)
        self._width = max_span + self._stride - 1
        min_jaccard = min(
            t.needed / (self._width + len(t.shingles) - t.needed) for t in templates
        )
        shape = config.bands_for(min_jaccard), config.band_rows
        self._multipliers = (
            np.random.default_rng(config.seed).integers(
                2**64, size=shape, dtype=np.uint64
            )
            | 1
        )
        keys = np.concatenate(
            [self._band_keys(template.shingles[None]) for template in templates]
        ).ravel()
        self._template_of_key = np.argsort(keys) // len(self._multipliers)
        self._bands = HashIndex(np.sort(keys))
        self._shingles = HashIndex(
            np.unique(np.concatenate([template.shingles for template in templates]))
        )

    def candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, _Template]]:
        """Yield (text index, template) pairs where a window of the text shares a band key with the template."""
        text_ids, starts, ends = self._windows(shingles, offsets)
        candidate_pairs = set()
        for batch_start in range(0, len(text_ids), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = shingles[
                np.minimum(
                    starts[batch, None] + np.arange(self._width), ends[batch, None] - 1
                )
            ]
            bands, keys = self._bands.find(self._band_keys(windows).ravel())
            pairs = (
                text_ids[batch][bands // len(self._multipliers)] * len(self._templates)
                + self._template_of_key[keys]
            )
            candidate_pairs.update(np.unique(pairs).tolist())
        for pair in sorted(candidate_pairs):
            text_idx, template_idx = divmod(pair, len(self._templates))
            yield text_idx, self._templates[template_idx]

    def _windows(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sliding windows, pruning those with too few template shingles to contain a match."""
        counts = -(-np.diff(offsets) // self._stride)
        text_ids = parent_indices(lengths_to_offsets(counts))
        starts = offsets[text_ids] + self._stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        ends = np.minimum(starts + self._width, offsets[text_ids + 1])
        hit_positions, _ = self._shingles.find(shingles)
        min_hits = min(template.needed for template in self._templates)
        has_enough_hits = (
            np.searchsorted(hit_positions, ends)
            - np.searchsorted(hit_positions, starts)
            >= min_hits
        )
        return text_ids[has_enough_hits], starts[has_enough_hits], ends[has_enough_hits]

    def _band_keys(self, windows: np.ndarray) -> np.ndarray:
        min_hashes = windows[:, 0, None, None] * self._multipliers
        for column in windows.T[1:]:
            np.minimum(
                min_hashes, column[:, None, None] * self._multipliers, out=min_hashes
            )
        return min_hashes.sum(axis=2)


def _find_matches(
    texts: pa.Array, indexes: list[_BandIndex], shingle_words: int
) -> pa.Array:
    words = Words.of(texts, WHITE_SPACE_AND_PUNCTUATION)
    shingles, offsets = words.shingles(shingle_words)
    matches = [[] for _ in range(len(texts))]
    for index in indexes:
        for text_idx, template in index.candidates(shingles, offsets):
            hit_count, first, last = template.best_place(
                shingles[offsets[text_idx] : offsets[text_idx + 1]]
            )
            if hit_count >= template.needed:
                start = (
                    words.starts[words.bounds[text_idx] + first]
                    - words.text_starts[text_idx]
                )
                end = (
                    words.ends[words.bounds[text_idx] + last + shingle_words - 1]
                    - words.text_starts[text_idx]
                )
                matches[text_idx].append(
                    (template.name, hit_count / len(template.shingles), start, end)
                )
    return pa.array(matches, pa.list_(pa.struct(_MATCH_FIELDS)))
