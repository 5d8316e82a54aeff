"""Tests that operator output is unchanged when each input task fails once after emitting its rows."""

import pytest
from pyspark import TaskContext

from fundlake.llm import (
    conversations,
    importance,
    near_duplicates,
    pseudo_likelihood,
    queries,
    simhash,
    warc,
    warc_writer,
)
from fundlake.runtime import scratch_dir
from tests.comparing import tuples
from tests.llm.texts import DOCS_SCHEMA, prose

# Groups of exact duplicates and near-duplicates.
CORPUS = [(n, f"{prose(250, n % 20)} {n % 40}") for n in range(80)]


def inject_task_failures(df, num_failures):
    """Pass ``df`` through tasks whose first ``num_failures`` attempts emit all rows, then fail."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() < num_failures:
            raise ConnectionError("a failure made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def train_and_score(docs):
    return pseudo_likelihood.score_documents(docs, pseudo_likelihood.train(docs))


def resample(docs):
    return importance.rank_documents(docs, docs.filter("doc_id < 5"))


def repair_chats(docs):
    turns_df = docs.selectExpr(
        "doc_id AS conv_id", "explode(sequence(0, doc_id)) AS turn", "text"
    )
    return conversations.report(
        conversations.repair_conversations(turns_df.selectExpr("*", "'user' AS role"))
    )


def archive_and_read(docs):
    spark = docs.sparkSession
    streams_dir = scratch_dir(spark, "streams")
    archives_dir = scratch_dir(spark, "archives")
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "string(doc_id) AS url", "text AS html"
    )
    warc_writer.write_gzip_streams(
        warc_writer.build_page_records(pages_df), streams_dir
    )
    warc.normalise_archives(spark, streams_dir, archives_dir)
    records_df = warc.read_records(warc.read_index(spark, archives_dir), archives_dir)
    return records_df.select("url", "record_type", "record_id", "refers_to", "payload")


@pytest.mark.parametrize(
    "operator",
    [
        near_duplicates.duplicate_classes,
        simhash.duplicate_components,
        queries.packing_plan,
        train_and_score,
        resample,
        repair_chats,
        archive_and_read,
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(frame, operator):
    baseline_rows, retried_rows = (
        tuples(operator(inject_task_failures(frame(CORPUS, DOCS_SCHEMA), n)))
        for n in (0, 1)
    )
    assert len(baseline_rows) == len(CORPUS)
    assert retried_rows == baseline_rows
