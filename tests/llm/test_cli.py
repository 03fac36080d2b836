"""Test that the CLI writes query results and never overwrites existing output."""

import pyarrow.parquet as pq
import pytest

from faretide.llm import cli


def test_writes_query_output_and_refuses_to_overwrite(
    spark, data_dir, tmp_path, capsys
):
    output = tmp_path / "shards"
    args = ["balanced-shards", "--data-dir", data_dir, "--output", str(output)]
    cli.main(args)
    input_ids = pq.read_table(f"{data_dir}/documents.parquet")["doc_id"].to_pylist()
    assert sorted(pq.read_table(output)["doc_id"].to_pylist()) == sorted(input_ids)

    with pytest.raises(SystemExit):
        cli.main(args)
    assert "exists already" in capsys.readouterr().err


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out.replace("-", "_")
    assert all(query.__name__ in help_text for query in cli.QUERIES)
