"""Tests for language identification on synthetic languages, evaluated on held-out texts."""

import pytest
import zstandard

from fundlake.llm import language
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_DOCS, SYLLABLES, prose

LABELLED_TEXT_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def dictionaries(cluttered):
    rows = [(lang, prose(40, seed, lang)) for lang in SYLLABLES for seed in range(60)]
    rows += [("south", prose(40, "copied"))] * 200
    rows += [
        (None, prose(40)),
        ("north", None),
        ("digits", "123"),
        ("north", prose(40, "quoted")),
    ]
    return language.train_dictionaries(cluttered(rows, LABELLED_TEXT_SCHEMA))


def predict_languages(docs_df, dictionaries, **options):
    return [
        prediction
        for (prediction,) in docs_df.select(
            language.predict_language(docs_df.sparkSession, dictionaries, **options)
        ).collect()
    ]


def test_training_skips_duplicates_mislabelled_text_and_rows_without_letters(
    dictionaries,
):
    assert list(dictionaries) == ["south", "north", "east"]
    assert dictionaries["south"].count(prose(40, "copied")[60:120].encode()) == 1
    assert "ño".encode() not in dictionaries["north"]


def test_sampling_tolerates_heavy_duplication_and_covers_full_texts(spark, frame):
    long_text = " ".join(
        f"{prose(300, part, 'east')} {part * 9} " * 3 for part in "abcde"
    )
    rows = [("north", prose(40, n, "north")) for n in range(20)] + [("east", long_text)]
    duplicates_df = spark.range(2_000_000).selectExpr("'north'", "'vik orn'")
    trained_dicts = language.train_dictionaries(
        frame(rows, LABELLED_TEXT_SCHEMA).union(duplicates_df), texts_per_language=10
    )
    assert (
        9 <= sum(text[:40].encode() in trained_dicts["north"] for _, text in rows) <= 10
    )
    assert all(part.encode() * 9 in trained_dicts["east"] for part in "abcde")


def test_predictions_match_reference_compression_sizes(frame, dictionaries):
    def compressed_size(text, dict_bytes):
        zstd_dict = zstandard.ZstdCompressionDict(
            dict_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        return len(zstandard.ZstdCompressor(6, zstd_dict).compress(text.encode()))

    lang_pairs = [
        (primary, secondary) for primary in SYLLABLES for secondary in SYLLABLES
    ]
    texts = [
        f"{prose(60, 'most', primary)} {prose(5, 'rest', secondary)}"
        for primary, secondary in lang_pairs
    ]
    for text, prediction in zip(
        texts,
        predict_languages(frame(list(enumerate(texts)), DOCS_SCHEMA), dictionaries),
    ):
        (best_size, lang), (second_size, _), _ = sorted(
            (compressed_size(text, d), k) for k, d in dictionaries.items()
        )
        assert (prediction.lang, prediction.margin) == (
            lang,
            pytest.approx(1 - best_size / second_size, abs=0.08),
        )


def test_long_mixed_language_text_has_low_score(frame, dictionaries):
    mixed_text = f"{prose(3000, 'a', 'north')} {prose(3000, 'b', 'south')}"
    assert (
        predict_languages(frame([(1, mixed_text)], DOCS_SCHEMA), dictionaries)[0].score
        < 0.8
    )


def test_identifies_held_out_texts_regardless_of_length_and_case(frame, dictionaries):
    rows = [
        (lang, prose(n, f"new {n}", lang).upper())
        for lang in SYLLABLES
        for n in (4, 30, 5000)
    ]
    predictions = predict_languages(frame(rows, LABELLED_TEXT_SCHEMA), dictionaries)
    assert [(p.lang, p.rejected) for p in predictions] == [
        (lang, False) for lang, _ in rows
    ]
    assert all(0.9 < p.score <= 1 for p in predictions)


def test_prediction_uses_full_text_not_just_prefix(frame, dictionaries):
    text = f"{prose(3000, 'a', 'north')} {prose(30_000, 'b', 'east')}"
    assert (
        predict_languages(frame([(1, text)], DOCS_SCHEMA), dictionaries)[0].lang
        == "east"
    )


def test_rejects_low_margins_and_breaks_ties_by_dictionary_order(frame, dictionaries):
    docs_df = frame([(1, prose(50, "new"))], DOCS_SCHEMA)
    (tie,) = predict_languages(
        docs_df, {"b": dictionaries["south"], "a": dictionaries["south"]}
    )
    assert tuple(tie) == ("b", 0.5, 0.0, True)
    assert predict_languages(docs_df, dictionaries, least_margin=0.9)[0].rejected
    assert tuple(predict_languages(docs_df, {"only": b"la"})[0]) == (
        "only",
        1.0,
        1.0,
        False,
    )


def test_handles_edge_case_rows(cluttered, dictionaries):
    docs_df = cluttered(EDGE_CASE_DOCS, DOCS_SCHEMA)
    predictions = predict_languages(docs_df, dictionaries)
    assert [tuple(p) for p in predictions[:4]] == [("und", 0.0, 0.0, True)] * 4
    assert [p.lang for p in predictions[4:]] == ["south"] * 4
    assert (
        language.filter_identified(docs_df, dictionaries).collect()
        == docs_df.collect()[4:]
    )


def test_handles_empty_input(frame, dictionaries):
    assert language.train_dictionaries(frame([], LABELLED_TEXT_SCHEMA)) == {}
    assert (
        language.train_dictionaries(frame([("north", None)], LABELLED_TEXT_SCHEMA))
        == {}
    )
    assert predict_languages(frame([], DOCS_SCHEMA), dictionaries) == []
    assert predict_languages(frame([(1, "la")], DOCS_SCHEMA), {})[0].lang == "und"


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(ValueError, match="different values"):
        language.train_dictionaries(
            spark.range(600).selectExpr("string(id) lang", "'a' text")
        )
