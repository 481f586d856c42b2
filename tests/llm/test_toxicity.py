"""Tests for deobfuscation and held-out toxicity scoring. The insults are synthetic test data."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pytest

from tallyweave.llm.deobfuscation import LOOKALIKES, build_lattice, with_restored_text
from tallyweave.llm.toxicity import ToxicityModel, train_toxicity_model, with_toxicity
from tests.llm.corpora import documents, edge_case_rows, text

INSULTS = ("idiot", "stupid", "loser", "worthless", "fool")
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "l0$3r!!": "loser!!",
    "w0rthl3$$,": "worthless,",
    "i d i o t": "idiot",
    "l 0 s 3 r.": "loser.",
    "s.t.u.p.i.d": "stupid",
    "stuuuupiiid": "stupid",
    "fooooool": "fool",
    "f-0-0-1": "fool",
}
LABELS_SCHEMA = "doc_id LONG, label INT"


def surround_with_text(rng: random.Random, word: str) -> str:
    return f"{text(rng, rng.randint(5, 90))} {word} {text(rng, rng.randint(5, 90))}"


def obfuscate(rng: random.Random, word: str) -> str:
    """Obfuscate a word with random lookalike symbols, repeated letters and separators."""
    symbols = {
        letter: symbol for symbol, letters in LOOKALIKES.items() for letter in letters
    }
    letters = [symbols.get(char, char) if rng.random() < 0.3 else char for char in word]
    letters[rng.randrange(len(word))] *= rng.choice([1, 1, 2, 4])
    return rng.choice(["", "", "", " ", ".", "-"]).join(letters)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(1)
    rows = [
        (n, surround_with_text(rng, INSULTS[n % 5] if n < 75 else ""))
        for n in range(600)
    ]
    labels = [(n, int(n < 75)) for n in range(500)]
    labels += [labels[0], (501, None), (None, 1), (1000, 0), (9999, 1)]
    docs = documents(spark, rows + edge_case_rows(1000))
    return train_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA), 200)


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    expected = {
        f"Ka {raw} lo": f"ka {restored} lo"
        for raw, restored in OBFUSCATED_WORDS.items()
    }
    expected |= {"Kalo,  mita 2024!\n": "kalo,  mita 2024!\n", None: ""}
    restored_df = with_restored_text(
        documents(spark, list(enumerate(expected))), model.characters
    )
    assert dict(restored_df.select("text", "restored").collect()) == expected


@pytest.mark.parametrize("written", [b"l0$3r", b"k a 1 0", b"t444.r3", b"m!iii"])
def test_viterbi_finds_min_cost_lattice_path(model, written):
    def path_cost(path: tuple) -> float:
        context = 0
        total = sum(channel_cost for _, channel_cost in path)
        for byte in b"".join(emitted for emitted, _ in path) + b" ":
            context, step_cost = model.characters.extend(context, byte)
            total += step_cost
        return total

    best_path = min(product(*build_lattice(written)), key=path_cost)
    assert model.characters.decode(written) == b"".join(
        emitted for emitted, _ in best_path
    )


def test_decoded_path_has_min_cost_on_random_lattices(model):
    def language_model_cost(candidate: bytes) -> float:
        context, total = 0, 0.0
        for byte in candidate + b" ":
            context, step_cost = model.characters.extend(context, byte)
            total += step_cost
        return total

    rng = random.Random(3)
    for _ in range(300):
        raw = "".join(rng.choices("idotkaa10$!6 .-", k=rng.randint(1, 9))).encode()
        costs = {}
        for path in product(*build_lattice(raw)):
            candidate = b"".join(emitted for emitted, _ in path)
            cost = language_model_cost(candidate) + sum(
                channel_cost for _, channel_cost in path
            )
            costs[candidate] = min(cost, costs.get(candidate, cost))
        assert costs[model.characters.decode(raw)] == pytest.approx(min(costs.values()))


def test_decoding_only_suspicious_spans_has_high_recall_against_full_decoding(model):
    rng, words = random.Random(4), INSULTS * 200
    texts = [f"{text(rng, 4)} {obfuscate(rng, word)} {text(rng, 4)}" for word in words]
    span_decoded = model.characters.restore(pa.array(texts)).to_pylist()
    fully_decoded = [model.characters.decode(raw.encode()).decode() for raw in texts]
    recovered = [
        word in restored.split()
        for word, raw, restored, decoded in zip(
            words, texts, span_decoded, fully_decoded
        )
        if word not in raw and word in decoded.split()
    ]
    assert len(recovered) > 500 and sum(recovered) >= 0.9 * len(recovered)


def test_classifies_held_out_texts_including_obfuscated_insults(model):
    rng = random.Random(2)
    toxic = [surround_with_text(rng, word) for word in [*INSULTS, *OBFUSCATED_WORDS]]
    toxic.append(f"{text(rng, 30_000)} 1d10t")
    assert model.score(pa.array(toxic)).min() > 0.7
    assert (
        model.score(pa.array([surround_with_text(rng, "") for _ in range(300)])).max()
        < 0.3
    )


# These spellings are synthetic test data.
@pytest.mark.parametrize(
    "written",
    [
        "id iot",
        "id i ot",
        "i  d  i  o  t",
        "i\td\ni o t",
        "i. d. i. o. t.",
        "iidiot",
        "idioot",
    ],
)
def test_split_words_and_doubled_letters_are_restored(model, written):
    texts = pa.array([f"ka {written} lo"])
    assert model.characters.restore(texts)[0].as_py().replace(".", "") == "ka idiot lo"
    assert model.score(texts)[0] > 0.7


def test_edge_case_rows_have_low_toxicity(spark, model):
    scored = with_toxicity(documents(spark, edge_case_rows(0)), model).collect()
    assert len(scored) == len(edge_case_rows(0)) and all(
        0 < row.score < 0.3 for row in scored
    )
    assert with_toxicity(documents(spark, []), model).collect() == []


def test_empty_training_set_gives_neutral_scores(spark):
    empty_model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert empty_model.score(pa.array(["1d10t", None])).tolist() == [0.5, 0.5]
