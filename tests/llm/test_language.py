"""Test language identification on held-out texts in synthetic languages."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import zstandard

from tallyweave.llm.language import filter_identified, train_dictionaries, with_language
from tests.llm.corpora import SYLLABLES, row_multiset, documents, edge_case_rows, text


def labelled(seed: int, num_words: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, text(rng, num_words, lang), lang) for n in range(40) for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def dictionaries(spark) -> dict[str, bytes]:
    invalid_rows = [(1, None, "aa"), (2, "12 ?", "dd"), (3, "no language given", None)]
    return train_dictionaries(
        documents(spark, labelled(1, 60) + invalid_rows, "lang STRING")
    )


def test_identifies_held_out_texts_of_any_length(spark, dictionaries):
    rows = labelled(2, 8) + labelled(3, 2_000)[:6]
    rows += [
        (n, value.upper().replace(" ", "!! "), lang)
        for n, value, lang in labelled(4, 30)
    ]
    actual = with_language(
        documents(spark, rows, "lang STRING"), dictionaries
    ).collect()
    assert sorted(dictionaries) == sorted(SYLLABLES) and len(actual) == len(rows)
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in actual)
    assert not any(row.rejected for row in actual)


def test_dictionary_lists_top_words_in_ascending_document_frequency(spark):
    rows = [row for row in labelled(6, 60) if row[2] == "bb"]
    doc_freq = Counter(word for _, value, _ in rows for word in set(value.split()))
    trained = train_dictionaries(documents(spark, rows * 2, "lang STRING"), words=100)
    assert [doc_freq[word] for word in trained["bb"].decode().split()] == sorted(
        doc_freq.values()
    )[-100:]


def test_predictions_match_brute_force_compression(spark, dictionaries):
    def compressed_size(value: str, lang: str) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionaries[lang], zstandard.DICT_TYPE_RAWCONTENT
        )
        return len(zstandard.ZstdCompressor(19, zstd_dict).compress(value.encode()))

    rng = random.Random(7)
    pairs = (rng.sample(sorted(SYLLABLES), 2) for _ in range(60))
    texts = [f"{text(rng, rng.randint(0, 15), a)} {text(rng, 70, b)}" for a, b in pairs]
    for row in with_language(
        documents(spark, list(enumerate(texts))), dictionaries
    ).collect():
        assert row.lang_pred == min(
            dictionaries, key=lambda lang: compressed_size(row.text, lang)
        )


def test_prediction_uses_full_text_and_balanced_mix_has_low_margin(spark, dictionaries):
    rng = random.Random(5)
    prefix = text(rng, 2_000, "aa")
    rows = [
        (1, f"{prefix} {text(rng, 9_000, 'bb')}"),
        (2, f"{prefix} {text(rng, 1_800, 'bb')}"),
    ]
    skewed, balanced = (
        with_language(documents(spark, rows), dictionaries).orderBy("doc_id").collect()
    )
    assert skewed.lang_pred == "bb" and balanced.margin < skewed.margin / 2


def test_handles_edge_case_rows_ties_and_missing_dictionaries(spark, dictionaries):
    docs_df = documents(spark, edge_case_rows(0))
    actual = {row.doc_id: row for row in with_language(docs_df, dictionaries).collect()}
    assert {
        (actual[n].lang_pred, actual[n].score, actual[n].rejected) for n in range(4)
    } == {("und", 0.0, True)}
    assert actual[4].lang_pred in dictionaries
    unambiguous_df = docs_df.filter("doc_id IS NULL OR doc_id NOT IN (4, 5)")
    assert row_multiset(
        filter_identified(unambiguous_df, dictionaries)
    ) == row_multiset(documents(spark, edge_case_rows(0)[6:]))

    identical_dictionaries = dict.fromkeys(["y", "x"], dictionaries["aa"])
    tied = with_language(docs_df.filter("doc_id = 6"), identical_dictionaries).first()
    assert (tied.lang_pred, tied.rejected) == ("x", True)
    assert train_dictionaries(documents(spark, [], "lang STRING")) == {}
    assert {row.lang_pred for row in with_language(docs_df, {}).collect()} == {"und"}
    assert with_language(documents(spark, []), dictionaries).collect() == []


def test_logs_rejection_of_all_documents_when_dictionaries_are_missing(spark, caplog):
    assert filter_identified(documents(spark, edge_case_rows(0)), {}).collect() == []
    assert "every document is rejected" in caplog.text
