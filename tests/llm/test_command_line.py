"""Tests for running the corpus operators as standalone command-line jobs."""

import pytest

from hearthmark.llm.__main__ import JOBS, main
from hearthmark.sources.tables import read_table
from tests.support import read_rows, table_folder


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_publishes_complete_output(spark, tmp_path):
    input_folder = table_folder("sf0.001")
    main(["chats", input_folder, str(tmp_path)])
    formatted_by_id = dict(
        read_table(spark, str(tmp_path)).select("conv_id", "formatted").collect()
    )
    assert set(formatted_by_id) == {
        row["conv_id"] for row in read_rows(input_folder, "conversations")
    }
    assert all(formatted_by_id.values())
