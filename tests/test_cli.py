"""The command-line entry point runs a job and writes its result."""

from geoledger.__main__ import job_names, main
from geoledger.session import new_work_path


def test_cli_writes_result(spark, small):
    assert "validate_occurrences" in job_names() and "_raw" not in job_names()
    out = new_work_path(spark, "t-cli")
    main(["occurrences_by_category", small, out])
    assert spark.read.parquet(out).count() == \
        spark.read.parquet(f"{small}/occurrence_store.parquet").select("category").distinct().count()
