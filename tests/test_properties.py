"""Property tests: tagging of randomly built raw rows agrees with the DuckDB statement of the
rules, and validation partitions the input."""

import duckdb
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from geoledger.operators import validation as V

# Field values built for the test: well-formed values mixed with awkward ones.
IDS = st.sampled_from(["1", "2", "07", "7", " 7 ", "0", "abc", "", "NA", None, "+3", "3"])
DATES = st.sampled_from(["2024-02-29", "2023-02-29", "2024-1-5", "2024-01-05 23:59:59", "2024-01-05 24:00:00",
                         "31/12/2023", "ontem", "", None, " 2024-03-01 ", "0000-01-01", "2027-01-01"])
CATS = st.sampled_from(["Furto", " roubo\t", "", " ", " ", "NA", "null", None, "iluminação PÚBLICA"])
NUMS = st.sampled_from(["-23.5", "-34", "6", "-74", "-34.0000001", "inf", "-Infinity", "NaN", "1d", "0x1p3",
                        "-23,5", "abc", "", None, " -46.6 ", ".5", "1e1", "-"])

ROW = st.tuples(IDS, DATES, CATS, st.just("d"), st.sampled_from(["são paulo", None, " X "]),
                st.sampled_from(["sp", None]), NUMS, NUMS)

SCHEMA = ("id string, occurrence_date string, category string, description string, city_name string, "
          "state_code string, latitude string, longitude string, source_file string, received_at timestamp_ntz")


@settings(max_examples=6, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_tagging_matches_sql(spark, rows):
    full = [r + ("f", None) for r in rows]
    df = spark.createDataFrame(full, SCHEMA)
    got = sorted(((r.id, r.occurrence_date, r.category, r.latitude, r.longitude, r.reason)
                  for r in V.tag_reasons(df).collect()), key=repr)
    con = duckdb.connect()
    con.register("occurrence_raw", df.toPandas())
    exp = sorted((tuple(r) for r in con.sql(
        f"SELECT id, occurrence_date, category, latitude, longitude, reason FROM ({V.TAG_REASONS_SQL})").fetchall()),
        key=repr)
    assert got == exp
    tagged = V.tag(df)
    assert V.clean_rows(tagged).count() + V.rejected_rows(tagged).count() == len(rows)


# Text made up for the test from an alphabet of awkward characters.
TEXT = st.one_of(
    st.sampled_from(["NA", "null", "", "#N/A", None]),
    st.text(alphabet=list('ab ,"\n\r\t  çã;\\\''), max_size=12),
)


@settings(max_examples=5, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=30))
def test_csv_round_trip(spark, values):
    from geoledger.functions.text import MISSING_TOKENS
    from geoledger.session import new_work_path
    from geoledger.sources.csv import read_csv_text, write_csv
    rows = [(str(i), a, b) for i, (a, b) in enumerate(values)]
    path = new_work_path(spark, "t-csv-prop")
    write_csv(spark.createDataFrame(rows, "id string, category string, description string"), path)
    got = {r.id: (r.category, r.description) for r in read_csv_text(spark, path, ("id", "category", "description")).collect()}

    def expect(v):
        return None if v is None or v in MISSING_TOKENS else v
    assert got == {i: (expect(a), expect(b)) for i, a, b in rows}
