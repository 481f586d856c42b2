"""Round-trip tests for the token store, using whole-text tokenization as the reference."""

from __future__ import annotations

import os
import random
import weakref
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyweave.llm import tokenizing
from tallyweave.llm.token_store import TokenStore, write_token_store
from tallyweave.llm.tokenizing import Encoder
from tests.llm.corpora import documents, edge_case_rows, text

TEXT_FRAGMENTS = (
    "a B 's é é ́ Σ İ 7 . , ! \x01 \x1c \x85   <|endoftext|> <|ENDOFTEXT|>".split(" ")
)
TEXTS = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, *" \t\n\x0b\x0c\r"]) | st.text(max_size=2),
    max_size=25,
)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_ids(tokenizer: Tokenizer, value: str | None) -> list[int]:
    return [*tokenizer.encode(value or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_regardless_of_cache_state(
    monkeypatch, name, by_word
):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_TOKENS", 500)
    encoder = Encoder(tokenizer_path(name), 2)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert encoder.by_word == by_word

    @settings(deadline=None, max_examples=300)
    @given(st.lists(TEXTS.map("".join), min_size=1, max_size=4))
    def check(texts):
        actual = [
            np.frombuffer(ids, "<u2").tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert actual == [expected_ids(tokenizer, value) for value in texts]

    check()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(9)
    return [
        (n, text(rng, 25)) for n in rng.sample(range(-900, 900), 900)
    ] + edge_case_rows(1000)


@pytest.fixture(scope="module")
def store(spark, rows, tmp_path_factory) -> TokenStore:
    path = tmp_path_factory.mktemp("tokens") / "a store"
    return write_token_store(
        documents(spark, rows), Encoder(tokenizer_path(), 2), str(path)
    )


def test_all_rows_round_trip_in_doc_id_order(spark, rows, store):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ordered = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    token_ids = [expected_ids(tokenizer, value) for _, value in ordered]
    starts = accumulate(map(len, token_ids), initial=0)
    actual = store.read(spark).orderBy("start").collect()
    assert [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(ordered, starts, token_ids)
    ]
    assert store.manifest["tokens"] == sum(map(len, token_ids))


def test_fetches_single_document_by_id(rows, store):
    doc_id, value = rows[17]
    [ids] = store.fetch(doc_id)
    assert ids.tolist() == expected_ids(Tokenizer.from_file(tokenizer_path()), value)
    assert len(store.fetch(1007)) == 2 and store.fetch(5000) == []


def test_dictionary_improves_compression_of_short_documents(spark, rows, store):
    encoded = Encoder(tokenizer_path(), 2).encode(
        pa.array([value for _, value in rows[:900]])
    )
    index_df = spark.read.parquet(f"{store.path}/index.parquet").filter("doc_id < 1000")
    stored_bytes = index_df.groupBy().sum("length").first()[0]
    assert stored_bytes < 0.8 * sum(len(zstandard.compress(ids)) for ids in encoded)


@pytest.mark.parametrize("few", [[], [(1, "one"), (2, None)]])
def test_small_store_round_trips_and_rejects_overwrite_and_corruption(
    spark, tmp_path, few
):
    docs = documents(spark, few)
    encoder = Encoder(tokenizer_path(), 70_000)
    path = tmp_path / "store"
    actual = write_token_store(docs, encoder, str(path)).read(spark).collect()
    assert [np.frombuffer(row.ids, "<u4")[-1] for row in actual] == [70_000] * len(few)
    with pytest.raises(FileExistsError):
        write_token_store(docs, encoder, str(path))
    # Deliberately corrupt the compression dictionary.
    (path / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore(str(path))


def test_encoder_is_freed_when_last_reference_is_deleted():
    encoder = Encoder(tokenizer_path(), 2)
    encoder.encode(pa.array(["Some words, to fill the caches."]))
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None
