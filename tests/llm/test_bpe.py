"""Tests for BPE, using the tokenizers library as the reference implementation."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.llm.support import documents
from tests.support import data_dir, read_table_rows, collect_sorted_tuples
from webevents.llm import bpe, queries

EDGE_CASE_TEXTS = [
    "",
    " ",
    "it's  we'RE 'll\n\n\tx \r\n",
    "<|endoftext|>",
    "a <|endoftext|><|endoftext|> <|endoftext",
    "naïve 東京 😀\0\x1c\x85\xa0  ١٢٣ ࢏\U0010ffff",
    "a" * 5001,
    " " * 3000 + "=" * 3000,
    "".join(random.Random(0).choices("etaoinshr", k=30_000)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


def get_reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=500)
@given(
    strategies.lists(strategies.text() | strategies.text("1  ''srle\n.é"), min_size=1)
)
def test_encoding_matches_reference_tokenizer(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts))
    assert encoded.to_pylist() == [
        get_reference_token_ids(library, text) for text in texts
    ]
    assert vocabulary.decode(encoded).to_pylist() == texts


def test_tokens_do_not_span_fragment_boundaries(vocabulary):
    for token in vocabulary.tokens.to_pylist()[:-1:7]:
        assert list(
            vocabulary.fragment_starts(np.frombuffer(token, np.uint8), [0])
        ) == [0]
    assert list(
        vocabulary.fragment_starts(np.frombuffer(b"theqZand", np.uint8), [0])
    ) == [0, 4]


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    docs = documents(
        spark, [(None, None), (1, "twice"), (1, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    )
    round_trip_df = docs.withColumn("ids", bpe.encode("text", vocabulary)).withColumn(
        "back", bpe.decode("ids", vocabulary)
    )
    rows = round_trip_df.collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    assert all(
        row.ids == get_reference_token_ids(library, row.text)
        and row.back == (row.text or "")
        for row in rows
    )
    assert round_trip_df.limit(0).count() == 0


def test_decoding_handles_partial_characters_and_unknown_ids(
    spark, vocabulary, library
):
    truncated_ids = get_reference_token_ids(library, "a😀")[:-1]
    df = spark.createDataFrame(
        [(truncated_ids,), (None,), ([64, None, -1, 10**6],)], "ids array<int>"
    )
    assert [row[0] for row in df.select(bpe.decode("ids", vocabulary)).collect()] == [
        library.decode(truncated_ids),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_document_digests_match_reference_tokenizer(spark, library):
    expected = []
    for row in read_table_rows(data_dir("sf0.01"), "documents"):
        ids = np.array(get_reference_token_ids(library, row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(
        queries.tokenize_documents(spark, data_dir("sf0.01"))
    ) == sorted(expected)
