"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from its most frequent words. A text is
compressed with every dictionary and assigned the language with the smallest output. The prediction
is rejected if the margin over the runner-up is too small.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from statistics import median_high

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.batches import (
    Columns,
    rows_to_columns,
    map_batches,
    share,
    slice_by_bytes,
    sanitize_text,
    with_text_columns,
)
from tallyweave.llm.samples import draw
from tallyweave.llm.words import plain
from tallyweave.operators.ranking import top_k

log = logging.getLogger(__name__)

UNDETERMINED = "und"
MIN_MARGIN = 0.01
SAMPLE_DOCUMENTS = 1_000
DICTIONARY_WORDS = 8_000
MAX_LANGUAGES = 1_000

_MAX_WORD_BYTES = 40
_LEVEL, _SHORTEST_MATCH = 6, 4
# Compress in chunks, because a long text would soon match only itself and not the dictionary.
_PIECE_BYTES = 2_048
# The compressor skips a block's last bytes and stores the block raw if the savings are small.
# Highly compressible padding moves the text away from the end and guarantees enough savings.
_FILLER = bytes(64)
_EVEN_ODDS_MARGIN = 0.03
_DIGITS_TO_SPACES = bytes.maketrans(b"0123456789", b" " * 10)


def train_dictionaries(
    docs: DataFrame, sample_size: int = SAMPLE_DOCUMENTS, words: int = DICTIONARY_WORDS
) -> dict[str, bytes]:
    """Train a dictionary per ``lang`` on the full ``text`` of about ``sample_size`` documents each.

    A dictionary lists the top ``words`` words by document frequency, with the most frequent last,
    where back-references are cheapest. Unlike running text, a word list cannot produce long matches
    on boilerplate. Dictionaries are truncated to the median length so that languages with more data
    have no advantage. Rows with no language or no letters are ignored, and duplicates count once.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), sanitize_text()).dropna(
        subset="lang"
    )
    lang_counts = labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    if not lang_counts:
        return {}
    fractions = F.create_map(
        *(F.lit(x) for lang, n in lang_counts for x in (lang, sample_size / n))
    )
    sample_df = labelled_df.filter(draw("text") < fractions[F.col("lang")]).distinct()
    word_groups = map_batches(
        sample_df, _extract_language_words, "lang STRING, word BINARY"
    ).groupBy("lang", "word")
    order = [F.desc("count"), F.xxhash64("word")]
    top_words_df = top_k(word_groups.count(), order, words, by=["lang"])
    rarest_first = F.sort_array(F.collect_list(F.struct("position", "word")), asc=False)
    vocabularies = top_words_df.groupBy("lang").agg(rarest_first["word"]).collect()
    dictionaries = {
        lang: b" ".join([b"", *vocab, b""]) for lang, vocab in sorted(vocabularies)
    }
    max_bytes = median_high(map(len, dictionaries.values())) if dictionaries else 0
    return {lang: content[-max_bytes:] for lang, content in dictionaries.items()}


def with_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict each row's language and add ``lang_pred``, ``margin``, ``score`` and ``rejected``.

    The margin is the fraction of bytes that the best dictionary saves over the second best, and the
    score maps it to 0..1. A text is rejected if its margin is below ``min_margin``, as with ties
    and bilingual texts. Ties go to the first language in code-point order.

    A text that is null or has no letters is labelled ``und``, scored 0 and rejected, as is every
    text if there are no dictionaries. With a single dictionary the margin is 1. Rows are classified
    independently, without a shuffle. Existing columns with the output names are overwritten.
    """
    broadcast_dicts = share(docs, sorted(dictionaries.items()))
    schema = "lang_pred STRING, margin DOUBLE"
    classified_df = with_text_columns(
        docs, lambda texts: _classify(texts, broadcast_dicts.value), schema
    )
    margin = F.zeroifnull("margin")
    return classified_df.withColumns(
        {
            "margin": margin,
            "score": margin / (margin + (1 - margin) * _EVEN_ODDS_MARGIN),
            "rejected": F.isnull("margin") | (margin < min_margin),
        }
    )


def filter_identified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows that :func:`with_language` does not reject, unchanged.

    If there are no dictionaries, log a warning and return no rows.
    """
    if not dictionaries:
        log.warning("no language is known, so every document is rejected")
    nested_df = docs.select(F.struct("*").alias("row"), "text")
    return (
        with_language(nested_df, dictionaries, min_margin)
        .filter(~F.col("rejected"))
        .select("row.*")
    )


def _tokenize_without_digits(texts: pa.Array) -> Iterator[list[bytes]]:
    return (text.translate(_DIGITS_TO_SPACES).split() for text in plain(texts))


def _extract_language_words(batch: pa.RecordBatch) -> Iterator[Columns]:
    for row_slice in slice_by_bytes(batch["text"]):
        texts = zip(
            batch["lang"][row_slice].to_pylist(),
            _tokenize_without_digits(batch["text"][row_slice]),
        )
        rows = [
            (lang, piece)
            for lang, words in texts
            for piece in _distinct_word_pieces(words)
        ]
        yield rows_to_columns(rows, 2)


def _distinct_word_pieces(words: list[bytes]) -> set[bytes]:
    """Return the distinct words, splitting long ones to handle scripts written without spaces."""
    step = _MAX_WORD_BYTES
    return {
        word[i : i + step] for word in set(words) for i in range(0, len(word), step)
    }


def _classify(texts: pa.Array, dictionaries: list[tuple[str, bytes]]) -> Columns:
    compressors = [_build_compressor(content) for _, content in dictionaries]
    letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
    rows = []
    for has_letter, words in zip(letter_mask, _tokenize_without_digits(texts)):
        if not has_letter or not compressors:
            rows.append((UNDETERMINED, None))
            continue
        text = b" ".join([b"", *words, b""])
        chunk_starts = range(0, len(text), _PIECE_BYTES)
        chunks = [
            text[start : start + _PIECE_BYTES] + _FILLER for start in chunk_starts
        ]
        overhead = len(compressors[0].compress(_FILLER)) * len(chunks)
        sizes = [
            max(sum(len(c.compress(chunk)) for chunk in chunks) - overhead, 1)
            for c in compressors
        ]
        best_size, runner_up_size = sorted([*sizes, np.inf])[:2]
        rows.append(
            (dictionaries[sizes.index(best_size)][0], 1 - best_size / runner_up_size)
        )
    return rows_to_columns(rows, 2)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=_PIECE_BYTES,
        dict_size=len(content),
        min_match=_SHORTEST_MATCH,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
