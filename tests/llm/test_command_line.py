from dialbook.llm.__main__ import main
from tests.llm.corpora import make_df
from tests.support import assert_same_rows


def test_cli_writes_job_output(spark, tmp_path):
    docs = make_df(spark, [(1, "Released under the MIT License."), (2, None)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    main(
        [
            "document_licenses",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(output_df.select("doc_id", "license"), [(1, "MIT"), (2, None)])
