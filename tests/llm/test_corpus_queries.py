"""Test the built-in queries and the pipeline on the generated corpus and a hand-built one."""

import re
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, expr
from tokenizers import Tokenizer

import corpus_pipeline
from fundlake.llm import queries
from fundlake.llm.corpus import read_table, resolve_tokenizer_path
from tests.comparing import assert_same_rows, run_sql, tuples, values
from tests.llm.texts import EDGE_CASE_DOCS, SYLLABLES, prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def test_top_inner_products_matches_reference_sql(spark, data_dirs):
    expected = run_sql(queries.TOP_INNER_PRODUCTS_SQL, data_dirs["sf0.1"])
    assert_same_rows(queries.top_inner_products(spark, data_dirs["sf0.1"]), expected)


def test_language_accuracy_on_held_out_documents(spark, data_dirs):
    labels_df = read_table(spark, data_dirs["sf0.01"], "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.language_predictions(spark, data_dirs["sf0.01"])
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_dirs
):
    scored_df = queries.toxicity_scores(spark, data_dirs["sf0.1"]).where("held_out")
    labelled_df = scored_df.join(
        read_table(spark, data_dirs["sf0.1"], "labels"), "doc_id"
    )
    positive_rates = dict(labelled_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


@pytest.mark.parametrize(
    ("query", "table", "label", "lie"),
    [
        (
            queries.toxicity_scores,
            "labels",
            "toxic",
            "if(crc32(string(doc_id)) % 5 = 0, 1, toxic)",
        ),
        (
            queries.language_predictions,
            "documents",
            "lang",
            "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)",
        ),
    ],
    ids=["toxicity", "language"],
)
def test_held_out_labels_do_not_leak_into_results(
    spark, data_dirs, tmp_path, query, table, label, lie
):
    for name in ("documents", "labels"):
        df = read_table(spark, data_dirs["sf0.01"], name)
        df = df.withColumn(label, expr(lie)) if name == table else df
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(query(spark, str(tmp_path)), query(spark, data_dirs["sf0.01"]))


def test_url_verdicts_plan_has_no_python_udfs_or_cross_joins(spark, data_dirs, capsys):
    verdicts_df = queries.url_verdicts(spark, data_dirs["sf0.001"])
    verdicts_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert (
        verdicts_df.count() == read_table(spark, data_dirs["sf0.001"], "pages").count()
    )


def test_scores_and_segmentations_cover_every_document(spark, data_dirs):
    data_dir = data_dirs["sf0.001"]
    doc_count = read_table(spark, data_dir, "documents").count()
    assert (
        queries.pseudo_likelihood_scores(spark, data_dir)
        .where("log_likelihood < 0")
        .count()
        == doc_count
    )
    assert (
        queries.best_segmentations(spark, data_dir)
        .where("rank = 1 AND round_trip")
        .count()
        == doc_count
    )


def test_packed_pieces_match_token_checksums_and_fill_sequences(spark, data_dirs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE))
    expected = []
    for doc in (
        read_table(spark, data_dirs["sf0.001"], "documents").orderBy("doc_id").collect()
    ):
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -2048))])
        ):
            expected.append(
                (doc.doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_df = queries.packed_pieces(spark, data_dirs["sf0.001"])
    assert tuples(packed_df.drop("sequence_id", "offset")) == expected
    sequence_count, token_count = packed_df.agg(
        count_distinct("sequence_id"), F.sum("length")
    ).first()
    assert sequence_count < token_count / 2048 + 2


def test_exact_duplicates_share_a_class_and_most_others_are_singletons(
    spark, data_dirs
):
    docs_df = read_table(spark, data_dirs["sf0.01"], "documents")
    classes_df = queries.near_duplicate_classes(spark, data_dirs["sf0.01"]).join(
        docs_df, "doc_id"
    )
    distinct_counts = (
        count_distinct(*columns)
        for columns in (["text"], ["text", "class_id"], ["class_id"])
    )
    text_count, pair_count, class_count = classes_df.agg(*distinct_counts).first()
    assert text_count == pair_count and 0.95 * text_count < class_count < text_count


@pytest.fixture
def run_pipeline(spark, frame, cluttered, tmp_path):
    def run(docs, labels):
        cluttered(docs, DOCUMENTS_SCHEMA).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        frame(labels, "doc_id long, toxic int").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        return [
            spark.read.parquet(str(tmp_path / "out" / name))
            for name, _ in corpus_pipeline.STAGES
        ]

    return run


def test_each_stage_filters_expected_documents(
    spark, cluttered, run_pipeline, tmp_path
):
    languages = [*SYLLABLES]
    clean_docs = [
        (n, prose(60, n, languages[n % 3]), languages[n % 3]) for n in range(100, 400)
    ]
    # "vux" is a synthetic toxic term for this test.
    toxic_docs = [
        (n, f"{prose(60, n, languages[n % 3])} vux", None) for n in range(400, 460)
    ]
    duplicate_docs = [
        (500, clean_docs[0][1], None),
        (501, f"{clean_docs[0][1]} mi", None),
    ]
    labels = [(n, int(n >= 400)) for n in range(100, 460, 2)]
    stage_dfs = run_pipeline(
        [(*row, None) for row in EDGE_CASE_DOCS]
        + clean_docs
        + toxic_docs
        + duplicate_docs,
        labels,
    )

    assert all(
        df.columns == cluttered([], DOCUMENTS_SCHEMA).columns for df in stage_dfs[:3]
    )
    retained_ids = [
        values(df.select("doc_id"), "doc_id")
        for df in (*stage_dfs[:3], stage_dfs[3].where("piece = 0"))
    ]
    assert retained_ids[0] == [None, 5, 5, 6, *range(100, 460), 500, 501]
    assert retained_ids[1] == [None, 5, 5, 6, *range(100, 400), 500, 501]
    assert retained_ids[2] == retained_ids[3] == [None, 5, 6, *range(100, 400)]

    sequences_df = spark.read.parquet(str(tmp_path / "out" / "sequences"))
    sequences = dict(sequences_df.select("sequence_id", "ids").collect())
    tokens_by_doc = defaultdict(list)
    for piece in stage_dfs[3].drop("ids").orderBy("piece").collect():
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        tokens_by_doc[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE))
    decoded = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    }
    assert decoded == dict(stage_dfs[2].select("doc_id", "text").collect())


def test_pipeline_handles_empty_corpus(run_pipeline):
    assert all(df.isEmpty() for df in run_pipeline([], []))
