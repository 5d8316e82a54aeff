"""Tests that saving a result overwrites previous output but never unrelated files."""

import pytest
from pyspark.errors import AnalysisException

from fundlake.errors import OutputPathConflictError
from fundlake.sources.csv_files import write_csv
from fundlake.sources.results import ResultFolder
from tests.comparing import values


@pytest.fixture(params=["save_table", "save_csv"])
def save(request, spark, frame, tmp_path):
    save_method = getattr(ResultFolder(spark, str(tmp_path)), request.param)
    return lambda code: save_method("report", frame([(code,)], "code long"))


def test_rerun_overwrites_previous_result(save):
    save(1)
    assert values(save(2), "code") == [2]


@pytest.mark.parametrize("name", ["report", "report/notes.txt", "report/drafts/part-1"])
def test_output_path_conflict_preserves_unrelated_files(save, tmp_path, name):
    unrelated_file = tmp_path / name
    unrelated_file.parent.mkdir(parents=True, exist_ok=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(OutputPathConflictError):
        save(1)
    assert unrelated_file.read_text() == "keep me"


def test_write_csv_does_not_overwrite_raw_file(frame, tmp_path):
    raw_file = tmp_path / "nav_history.csv"
    raw_file.write_text("keep me")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(frame([(1,)], "code long"), str(raw_file))
    assert raw_file.read_text() == "keep me"
