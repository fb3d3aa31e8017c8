from hexloom.llm.__main__ import main
from tests.llm.support import DOCUMENT_SCHEMA, table


def test_runs_job_by_name_and_writes_output(spark, tmp_path):
    table(spark, [(1, "two words")], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        ["token_round_trip", "--data", str(tmp_path), "--out", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).first()[:2] == (1, 2)
