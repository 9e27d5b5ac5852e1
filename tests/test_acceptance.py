"""End to end: a generated raw table with four planted defects runs through every stage."""

import uuid

from geoledger.plans import stages as ST
from geoledger.plans import synthetic as SY
from geoledger.session import new_work_path


def test_generated_table_runs_through_all_stages(spark, small):
    municipality = spark.read.parquet(f"{small}/municipality.parquet")
    raw = SY.generate(spark, municipality, n=50_000, seed=11)
    root = new_work_path(spark, "t-accept")
    names = ST.TableNames(occurrences=f"o_{uuid.uuid4().hex[:8]}", rejected=f"r_{uuid.uuid4().hex[:8]}")
    m = {r.measure: r.value for r in ST.run_all_stages(spark, raw, root, names).collect()}
    assert (m["raw_rows"], m["valid_rows"], m["rejected_rows"]) == (50_004, 50_000, 4)
    assert m["violations"] == 0 and m["loaded"] == 1
    assert (m["stored_rows"], m["stored_rejected"]) == (50_000, 4)
    assert m["heat_rows"] == 50_000 and m["sample_rows"] == 2_000
    assert m["city_rows"] == municipality.select("city_name", "state_code").distinct().count()
    reasons = sorted(r.reason for r in spark.table(names.rejected).collect())
    assert reasons == sorted(["data inválida", "categoria vazia", "latitude/longitude ausente ou inválida",
                              "coordenada fora do Brasil"])
