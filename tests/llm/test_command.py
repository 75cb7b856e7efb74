"""Tests for running a single operator from the command line."""

import pytest

from duebook.llm.__main__ import main
from duebook.llm.queries import QUERIES, read_table


def test_writes_result_to_output_path(spark, sample_corpus, output):
    main(["document_prints", sample_corpus, output.path])
    written_df = spark.read.parquet(output.path).filter("size(prints) > 0")
    assert written_df.count() == read_table(spark, sample_corpus, "documents").count()


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in QUERIES)
