"""Test language identification: backoff levels, edge cases and held-out accuracy."""

import random

import pyarrow as pa

from keyweave.llm import queries
from keyweave.llm.language import fit_languages
from tests.llm.corpus import documents, generate_words, read_sample_rows

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The word "kakaka" belongs to one but has the character n-grams of another.
TRAINING_ROWS = [
    (1, "kakakal kakakam takaka kakakat", "ka"),
    (2, "Ölölö mölöm lölöm kakaka", "öl"),
    (3, "山川山 川山川山", "zh"),
    (3, "山川山 川山川山", "zh"),
    (4, "zzz zzz zzz", None),
    (None, None, "never"),
]


def collect_predictions(spark, model, texts) -> list[tuple]:
    result = (
        model.predict(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [(row.lang_pred, row.score) for row in result]


def test_known_words_override_ngrams_and_unseen_words_back_off_to_characters(spark):
    model = fit_languages(documents(spark, TRAINING_ROWS, SCHEMA))
    long_text = "takaka " * 100_000 + "mölöm " * 300_000
    texts = ["KAKAKA", "kakakak", "ÖLÖM—42", "川", "qqtqq", long_text]
    predictions = collect_predictions(spark, model, texts)
    assert model.languages == ["ka", "zh", "öl"]
    assert [language for language, _ in predictions] == [
        "öl",
        "ka",
        "öl",
        "zh",
        "ka",
        "öl",
    ]
    assert all(1 / 3 < score <= 1 for _, score in predictions)
    assert (model.score_words(pa.array(["kakaka"])) > 0).tolist() == [
        [False, False, True]
    ]


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    model = fit_languages(
        documents(spark, [(1, "same", "b"), (2, "same", "a")], SCHEMA)
    )
    texts = [None, "", " \n", "12 — 🙂 ½", "́", "same", "Ж"]
    assert (
        collect_predictions(spark, model, texts) == [("und", 0)] * 5 + [("a", 0.5)] * 2
    )


def test_all_texts_are_undetermined_without_training_data(spark):
    model = fit_languages(documents(spark, TRAINING_ROWS[4:], SCHEMA))
    assert collect_predictions(spark, model, ["zzz", None]) == [("und", 0)] * 2


def test_training_sample_is_bounded_and_includes_rare_language(spark):
    rng = random.Random(0)
    rows = [(n, " ".join(generate_words(rng, 20, 10**9)), "big") for n in range(3000)]
    model = fit_languages(
        documents(spark, [*rows, TRAINING_ROWS[1]], SCHEMA), max_sample_bytes=20_000
    )
    assert 500 < len(model.words.hashes) < 2000
    assert [
        language
        for language, _ in collect_predictions(spark, model, [rows[7][1], "möl"])
    ] == ["big", "öl"]


def test_held_out_accuracy_exceeds_threshold(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = dict(read_sample_rows(folder, "documents", "doc_id", "lang"))
    held_out = queries.predicted_languages(spark, folder).filter("held_out").collect()
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.97 * len(
        held_out
    )
