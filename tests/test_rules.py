"""Edge cases of parsing, normalisation and the validation rules, on rows built here."""

from datetime import date

from pyspark.sql import functions as F

from geoledger.functions.parse import id_key, parse_date, parse_number
from geoledger.functions.text import html_escape, is_blank, normalize_name, strip_text
from geoledger.operators import validation as V

RAW_SCHEMA = ("id string, occurrence_date string, category string, description string, city_name string, "
              "state_code string, latitude string, longitude string, source_file string, received_at timestamp_ntz")


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates(spark):
    good = ["2024-02-29", "2024-1-5", "2024-01-05 23:59:59", "2027-03-01", " 2024-01-05\t"]
    bad = ["2023-02-29", "2024-01-05 junk", "31/12/2023", "ontem", "", "NA", None, "2024-01-05 24:00:00",
           "0000-01-01", "2024-13-01"]
    assert one(spark, parse_date, good) == [date(2024, 2, 29), date(2024, 1, 5), date(2024, 1, 5),
                                            date(2027, 3, 1), date(2024, 1, 5)]
    assert one(spark, parse_date, bad) == [None] * len(bad)


def test_numbers(spark):
    assert one(spark, parse_number, ["-23.5", " 1e3 ", ".5", "1.", "+inf", "-Infinity", "INF"]) == \
        [-23.5, 1000.0, 0.5, 1.0, float("inf"), float("-inf"), float("inf")]
    bad = ["abc", "NaN", "nan", "-23,5", "1d", "0x1p3", "-", "", None, "1e", "e5"]
    assert one(spark, parse_number, bad) == [None] * len(bad)


def test_id_keys(spark):
    assert one(spark, id_key, ["7", "07", " 7 ", "+7", "abc", "NA", None, "", "0"]) == \
        ["7", "7", "7", "7", "abc", None, None, None, "0"]


def test_text(spark):
    # no-break space, em space and a tab around the value
    assert one(spark, strip_text, ["  são paulo \t", "x", "\x1c y \x1f"]) == ["são paulo", "x", "y"]
    assert one(spark, normalize_name, ["santa bárbara d'oeste", "embu-guaçu", "3a via", "ÉMMI do SUL", "NA", None]) \
        == ["Santa Bárbara D'Oeste", "Embu-Guaçu", "3A Via", "Émmi Do Sul", None, None]
    assert one(spark, is_blank, [None, "", "\t", " ", "NA", "null", " NA ", "x"]) == \
        [True, True, True, True, True, True, False, False]
    assert one(spark, html_escape, ["<script>'a'&\"b\"</script>", None]) == \
        ["&lt;script&gt;&#x27;a&#x27;&amp;&quot;b&quot;&lt;/script&gt;", ""]


# Raw rows below are made up for the test, many of them deliberately malformed.
def raw_row(**kw):
    base = dict(id="1", occurrence_date="2024-01-05", category="Furto", description="d", city_name="x",
                state_code="SP", latitude="-23.5", longitude="-46.6", source_file="f", received_at=None)
    base.update(kw)
    return tuple(base[k] for k in ("id", "occurrence_date", "category", "description", "city_name", "state_code",
                                   "latitude", "longitude", "source_file", "received_at"))


def reasons(spark, rows):
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    return {r.id: r.reason for r in V.tag_reasons(df).collect()}


def test_rules_and_order(spark):
    rows = [
        raw_row(id="10", latitude=None, longitude="120"),
        raw_row(id="11", latitude="-34", longitude="-74"),
        raw_row(id="12", latitude="6", longitude="-34"),
        raw_row(id="13", latitude="6.000001"),
        raw_row(id="14", latitude="inf"),
        raw_row(id="15", latitude="-25.3", longitude="-57.6"),
        raw_row(id="7", occurrence_date="2023-02-29"),
        raw_row(id="07"),
        raw_row(id="20", occurrence_date="x", category=" ", latitude="80", longitude="120"),
        raw_row(id="20"),
        raw_row(id="30", category="NA"),
    ]
    r = reasons(spark, rows)
    assert r["10"] == V.MISSING_COORDINATES
    assert r["11"] == "" and r["12"] == "" and r["15"] == ""
    assert r["13"] == V.OUTSIDE_BOX and r["14"] == V.OUTSIDE_BOX
    assert r["7"] == f"{V.INVALID_DATE}; {V.DUPLICATE_ID}"
    assert r["07"] == V.DUPLICATE_ID
    assert r["30"] == V.BLANK_CATEGORY
    four = "; ".join([V.INVALID_DATE, V.BLANK_CATEGORY, V.OUTSIDE_BOX, V.DUPLICATE_ID])
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    assert sorted(x.reason for x in V.tag_reasons(df).filter("id = '20'").collect()) == sorted([V.DUPLICATE_ID, four])


def test_null_ids_are_one_key(spark):
    rows = [raw_row(id=None), raw_row(id="NA"), raw_row(id="5")]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    out = sorted((r.id or "-", r.reason) for r in V.tag_reasons(df).collect())
    assert out == [("-", V.DUPLICATE_ID), ("5", ""), ("NA", V.DUPLICATE_ID)]


def test_clean_and_rejected_partition_the_input(spark):
    rows = [raw_row(id=str(i), latitude="x" if i % 3 == 0 else "-23.5") for i in range(30)]
    rows.append(raw_row(id="29"))
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    tagged = V.tag(df)
    clean, rejected = V.clean_rows(tagged), V.rejected_rows(tagged)
    assert clean.count() + rejected.count() == len(rows)
    ids = [r.id for r in clean.collect()]
    assert len(ids) == len(set(ids))
    counts = V.validation_counts(tagged).collect()[0]
    assert counts.raw_rows == 31 and counts.valid_rows == clean.count()


def test_hot_key_is_split(spark):
    """A key holding most rows is spread over several join tasks and still counted exactly."""
    from geoledger.operators.skew import with_group_count
    df = spark.createDataFrame([("0", i) for i in range(500)] + [("1", 0), ("2", 0), ("2", 1)], "k string, v int")
    out = with_group_count(df, ["k"], "n", hot_share=0.1, rows_per_split=50)
    got = {(r.k, r.v): r.n for r in out.collect()}
    assert len(got) == 503
    assert got[("0", 7)] == 500 and got[("1", 0)] == 1 and got[("2", 1)] == 2


def test_empty_input_counts(spark):
    df = spark.createDataFrame([], RAW_SCHEMA)
    row = V.validation_counts(V.tag(df)).collect()[0]
    assert tuple(row) == (0, 0, 0, 0)
