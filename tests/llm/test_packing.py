import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import records
from wardgate.errors import ConfigurationError
from wardgate.llm.packing import (
    SequenceFormat,
    pack_sequences,
    chunk_lengths,
    explode_chunks,
)
from wardgate.llm.queries import VOCABULARY_FILE, packed_pieces
from wardgate.llm.tokens import Vocabulary

FRAGMENTS = [
    *"aZ1 ~\n\t\r.,'é\u00a0\u0085\u2003語😀\x00\x1c",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    " the",
    "~ ~",
]


@cache
def plain_tokenizer(name: str = VOCABULARY_FILE) -> Tokenizer:
    return Tokenizer.from_str(Vocabulary.load(name).content)


@cache
def encoder(name: str):
    return Vocabulary.load(name).encoder()


def encode_text(text: str | None, name: str = VOCABULARY_FILE) -> list[int]:
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def assert_gapless(chunks: list[dict], capacity: int) -> int:
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    ("name", "plain", "special"),
    [
        (VOCABULARY_FILE, VOCABULARY_FILE, ["<|endoftext|>"]),
        ("byte_bpe_50k.tiktoken", VOCABULARY_FILE, []),
        ("word_bpe_49k.json", "word_bpe_49k.json", []),
    ],
)
@settings(max_examples=400)
@given(data=st.data())
def test_distinct_word_encoding_matches_full_text_tokenization(
    name, plain, special, data
):
    text_strategy = st.lists(st.sampled_from(FRAGMENTS + special), max_size=25).map(
        "".join
    )
    texts = data.draw(st.lists(st.none() | text_strategy, min_size=1, max_size=5))
    token_ids, offsets = encoder(name)(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        encode_text(text, plain) for text in texts
    ]


@pytest.mark.parametrize("length", [512, 513, 514, 515, 1025, 1026, 1_100_000])
def test_long_whitespace_encoding_matches_reference_tokenizer(length):
    for text in ("\n" * length, "a" + "\n" * length + "b"):
        assert encoder(VOCABULARY_FILE)(pa.array([text]))[0].tolist() == encode_text(
            text
        )


@pytest.mark.parametrize(
    "layout", [SequenceFormat(), SequenceFormat(capacity=100, max_padding=0)]
)
def test_chunk_lengths_respect_max_padding(layout):
    for num_tokens in range(1, 2200):
        lengths = list(chunk_lengths(num_tokens, layout))
        assert sum(lengths) == num_tokens
        assert all(
            0 <= layout.capacity // (layout.capacity // n) - n <= layout.max_padding
            for n in lengths
        )


def test_packs_entire_corpus_with_little_padding(spark, medium_data):
    chunks = records(packed_pieces(spark, medium_data))
    docs_by_id = collect_by_id(spark.read.parquet(f"{medium_data}/documents.parquet"))
    tokens_by_doc = {
        doc_id: np.array([*encode_text(row["text"]), 0], "<u4")
        for doc_id, row in docs_by_id.items()
    }
    packed_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids, start = tokens_by_doc[chunk["doc_id"]], chunk["start"]
        assert (start, chunk["doc_tokens"]) == (
            packed_counts[chunk["doc_id"]],
            len(token_ids),
        )
        assert chunk["ids_crc32"] == zlib.crc32(
            token_ids[start : start + chunk["length"]]
        )
        packed_counts[chunk["doc_id"]] += chunk["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert packed_counts.total() > 0.99 * 1024 * assert_gapless(chunks, 1024)


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_packing_round_trips_edge_case_and_long_texts(spark, id_bytes):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 50_000)]
    layout = SequenceFormat(capacity=64, id_bytes=id_bytes, end_id=7)
    docs = with_clashing_columns(documents(spark, texts), "ids", "pieces", "offset")
    chunks = records(
        explode_chunks(
            pack_sequences(docs, Vocabulary.load(VOCABULARY_FILE), layout), layout
        )
    )
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        tokens_by_doc[chunk["doc_id"]] += np.frombuffer(
            chunk["ids"], layout.dtype
        ).tolist()
    assert tokens_by_doc == {
        doc_id: [*encode_text(text), 7] for doc_id, text in enumerate(texts)
    }
    assert_gapless(chunks, 64)


def test_sequence_holds_fixed_number_of_chunks_from_one_length_bucket(spark):
    texts = [
        " a" * (num_tokens - 1) for _ in range(12) for num_tokens in (60, 30, 19, 15)
    ]
    docs = documents(spark, texts).coalesce(1)
    sequences_df = pack_sequences(
        docs, Vocabulary.load(VOCABULARY_FILE), SequenceFormat(60)
    )
    length_patterns = Counter(
        tuple(chunk["length"] for chunk in row["pieces"])
        for row in records(sequences_df)
    )
    assert length_patterns == {
        (60,): 12,
        (30, 30): 6,
        (19, 19, 19): 4,
        (15, 15, 15, 15): 3,
    }


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    docs = table(spark, [(1, "a", None), (1, "a", None), (None, None, None)])
    chunks = records(explode_chunks(pack_sequences(docs, vocabulary)))
    assert Counter((chunk["doc_id"], chunk["length"]) for chunk in chunks) == {
        (1, 2): 2,
        (None, 1): 1,
    }
    assert pack_sequences(table(spark, []), vocabulary).isEmpty()


def test_missing_vocabulary_raises_configuration_error(tmp_path):
    with pytest.raises(ConfigurationError):
        Vocabulary.load(VOCABULARY_FILE, str(tmp_path))
