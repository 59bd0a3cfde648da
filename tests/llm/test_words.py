import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from wardgate.llm.arrays import HashIndex, mix64, slice_text_batches
from wardgate.llm.words import Words

TEXTS = st.lists(
    st.none()
    | st.text("aAb é\n\t\x00", max_size=40)
    | st.sampled_from(EDGE_CASE_TEXTS),
    max_size=6,
)


def same_partition(labels, other_labels) -> bool:
    return (
        len(set(labels))
        == len(set(other_labels))
        == len(set(zip(labels, other_labels, strict=True)))
    )


@settings(max_examples=300)
@given(TEXTS)
def test_hashes_match_iff_lowercased_words_match(texts):
    words = Words.of(pa.array(["sliced away", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert same_partition(
        [word.encode().lower() for text in texts for word in split_words(text)],
        words.hashes(),
    )


@settings(max_examples=300)
@given(TEXTS, st.integers(1, 5))
def test_shingles_match_iff_their_words_match(texts, width):
    words_per_text = [
        [word.encode().lower() for word in split_words(text)] for text in texts
    ]
    expected = [
        [
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in words_per_text
    ]
    shingles, offsets = Words.of(pa.array(texts, pa.string())).shingles(width)
    assert np.diff(offsets).tolist() == [
        len(text_shingles) for text_shingles in expected
    ]
    assert same_partition(
        [shingle for text_shingles in expected for shingle in text_shingles], shingles
    )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    words = ["a" * n + "b" + "a" * (39 - n) for n in range(40)]
    words += ["0" * 8 + "1" * 8 + "2" * 8, "0" * 8 + "2" * 8 + "1" * 8]
    assert len(set(Words.of(pa.array(words)).hashes())) == len(words)


@settings(max_examples=100)
@given(TEXTS, st.integers(1, 60))
def test_batch_slices_preserve_rows_and_respect_target_size(texts, target_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_text_batches([batch], target_bytes)
    ]
    assert [text for slice_texts in slices for text in slice_texts] == texts
    assert all(
        sum(len((text or "").encode()) for text in slice_texts[:-1]) <= target_bytes
        for slice_texts in slices
    )


def test_hash_index_finds_all_matching_pairs():
    indexed_hashes = np.sort(mix64(np.array([1, 2, 2, 3], np.uint64)))
    query_hashes = mix64(np.array([9, 2, 1], np.uint64))
    query_positions, index_positions = HashIndex(indexed_hashes).find(query_hashes)
    assert query_positions.tolist() == [1, 1, 2]
    assert (indexed_hashes[index_positions] == query_hashes[query_positions]).all()
