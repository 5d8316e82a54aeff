"""Fixture for DataFrames whose extra columns collide with the operators' internal column names."""

import pytest
from pyspark.sql.functions import lit

CONFLICTING_COLUMNS = (
    "bad band block bucket class_id cues depth digest fingerprint first fit host ids key "
    "lane lanes length mean node number offset original path payload piece rank record rows "
    "rule score sequence_id shard shingles signature size start target tokens value vector "
    "verdict word a.b audit buckets component_id conversation cost fault last part position "
    "times turns weight copies cue links partner_id similarity"
).split()


@pytest.fixture(scope="session")
def cluttered(frame):
    def create_df(rows, schema):
        return frame(rows, schema).select(
            "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
        )

    return create_df
