import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from txrisk.llm.language_id import fit_language_model, identify_languages
from txrisk.llm.queries import predicted_languages

# Synthetic training sentences.
LABELLED_DOCUMENTS = [
    (1, "The weather is nothing without walking through the night", "en"),
    (2, "The thing with which they were talking is nothing", "en"),
    (None, "Die Möglichkeit und die Freundlichkeit der Zeitung sind schön", "de"),
    (4, "Погода сегодня очень хорошая", "ru"),
    (5, "unlabelled words", None),
    (6, None, "fr"),
]
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(spark.createDataFrame(LABELLED_DOCUMENTS, SCHEMA))
    )


def collect_predictions(spark, model, texts):
    predictions = collect_by_id(
        identify_languages(
            with_conflicting_columns(create_documents_df(spark, texts)), model
        )
    )
    return [
        (predictions[doc_id]["lang_pred"], predictions[doc_id]["score"])
        for doc_id in range(len(texts))
    ]


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    predictions = collect_by_id(predicted_languages(spark, sample_dir))
    rows = read_table_rows(sample_dir)
    held_out = [row for row in rows if predictions[row["doc_id"]]["held_out"]]
    num_correct = sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    )
    assert len(predictions) == len(rows) and 0.15 < len(held_out) / len(rows) < 0.25
    assert num_correct / len(held_out) >= 0.97
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_uses_known_words_and_backs_off_to_ngrams_for_unseen_words(spark, model):
    texts = ["THE", "die!", "thinking", "Heiterkeit", "ööö", "дадада"]
    assert [
        lang for lang, _ in collect_predictions(spark, model, texts)
    ] == "en de en de de ru".split()


def test_prediction_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        " 12 + 3 = 15 ́ 😀",
        "日本語",
        "the " * 10 + "die und " * 700_000,
    ]
    assert model.languages == ["en", "de", "ru"]
    assert collect_predictions(spark, model, texts) == [
        *[("und", 0)] * 3,
        ("en", 1 / 3),
        ("de", 1),
    ]


def test_prediction_handles_duplicate_and_null_ids(spark, model):
    predictions = identify_languages(
        create_documents_df(spark, [(1, "the"), (1, "the"), (None, "the")]), model
    )
    assert [row["lang_pred"] for row in predictions.collect()] == ["en"] * 3


def test_training_downsamples_to_documents_per_language(spark):
    text_expr = "translate(string(id), '0123456789', 'abcdefghij') AS text"
    documents = spark.range(3_000).selectExpr(
        "id AS doc_id", text_expr, "if(id < 5, 'x', 'y') AS lang"
    )
    words, _ = fit_language_model(documents, documents_per_language=100).features[0]
    assert 70 < len(words) < 140


def test_model_with_100_languages_stores_every_word_once(spark):
    # Synthetic languages with disjoint vocabularies of 500 words each.
    text_expr = "translate(string(id), '0123456789', 'abcdefghij') AS text"
    documents = spark.range(50_000).selectExpr(
        "id AS doc_id", text_expr, "string(id % 100) AS lang"
    )
    model = fit_language_model(documents)
    words, table = model.features[0]
    assert len(words) == 50_000
    assert sum(len(values) for _, values in table.known) == 50_000
    assert (
        identify_languages(documents, model, ["lang"])
        .where("lang != lang_pred")
        .isEmpty()
    )


def test_training_and_prediction_handle_empty_input(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    empty_model = fit_language_model(spark.createDataFrame([], SCHEMA))
    assert collect_predictions(spark, empty_model, ["the"]) == [("und", 0)]
    empty_vocab_model = fit_language_model(
        spark.createDataFrame([(1, "123", "en")], SCHEMA)
    )
    assert collect_predictions(spark, empty_vocab_model, ["the"]) == [("en", 1)]
