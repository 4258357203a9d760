"""Test the CLI for the corpus jobs."""

from tests.llm.corpus import write_corpus
from tests.support import assert_same_rows
from tickloom.llm.__main__ import main


def test_cli_writes_job_output(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path / "data", documents=[(1, "Under the MIT License."), (2, None)]
    )
    main(["licence_scan", "--data", corpus_dir, "--output", str(tmp_path / "result")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")).select("doc_id", "labels"),
        [(1, "mit"), (2, "")],
    )
