from daytally.llm.__main__ import REPORTS, main
from tests.llm.corpus import read


def test_cli_writes_report_by_name(spark, awkward_corpus, tmp_path):
    main(["quality_verdicts", awkward_corpus, str(tmp_path / "verdicts.parquet")])
    assert read(tmp_path, "verdicts", "doc_id") == read(
        awkward_corpus, "documents", "doc_id"
    )
    assert len(REPORTS) == 10
