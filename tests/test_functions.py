import hashlib

from pyspark.sql import functions as F

from quire.functions.cells import cell_text
from quire.functions.dates import issued_text, safe_date
from quire.functions.keys import array_part, surrogate_key
from quire.functions.text import clean_org_name, strip_markup, words


def py_key(*parts):
    text = "\x1f".join("" if p is None else ("\x1e".join(p) if isinstance(p, list) else str(p))
                       for p in parts)
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)


def test_surrogate_key_matches_definition(spark):
    rows = [("ab", "c", 1, ["x", "y"]), ("a", "bc", 1, ["x", "y"]), (None, "", None, None),
            ("Ünïcode", None, -5, [])]
    df = spark.createDataFrame(rows, "a string, b string, n bigint, arr array<string>")
    got = df.select(surrogate_key(F.col("a"), F.col("b"), F.col("n"),
                                  array_part(F.col("arr"))).alias("k")).collect()
    assert [r.k for r in got] == [py_key(*r) for r in rows]
    assert got[0].k != got[1].k


def test_issued_text_and_dates(spark):
    cases = [([[2020]], "2020-01-01", "2020-01-01"), ([[2020, 3]], "2020-03-01", "2020-03-01"),
             ([[2020, 3, 9]], "2020-03-09", "2020-03-09"), ([[None]], None, None),
             ([[2020, 1, 2, 3]], None, None), ([[2020, 13]], "2020-13-01", None),
             ([[2021, 2, 30]], "2021-02-30", None), (None, None, None), ([[]], None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "dp array<array<int>>")
    got = df.select(issued_text(F.col("dp")).alias("t")).select(
        "t", safe_date(F.col("t")).cast("string").alias("d")).collect()
    assert [(r.t, r.d) for r in got] == [(c[1], c[2]) for c in cases]


def test_text_cleaning(spark):
    df = spark.createDataFrame([('  <i>"Inst" of "X"</i> ',), ("<jats:p>a</jats:p>b",)], "s string")
    got = df.select(clean_org_name(F.col("s")).alias("o"), strip_markup(F.col("s")).alias("m"),
                    words(F.col("s")).alias("w")).collect()
    assert got[0].o == "Inst of X"
    assert got[1].m == "ab"
    assert got[1].w == ["jats", "p", "a", "jats", "p", "b"]


def test_cell_text_forms(spark):
    df = spark.createDataFrame([(1.5, 7, "x"), (1e-7, None, None), (12345678901.0, 3, "")],
                               "d double, i int, s string")
    got = df.select(cell_text(F.col("d"), df.schema["d"].dataType).alias("d"),
                    cell_text(F.col("i"), df.schema["i"].dataType).alias("i"),
                    cell_text(F.col("s"), df.schema["s"].dataType).alias("s")).collect()
    assert got[0] == ("1.5", "7", "x")
    assert got[1].d == "0.0000001" and got[1].i is None and got[1].s is None
    assert got[2].d == "12345678901.0" and got[2].s == ""


def test_wildcards_are_percent_and_underscore_only(spark):
    from quire.functions.text import contains_like
    rows = spark.createDataFrame([("a\\b",), ("aXb",)], "t string")
    assert [r[0] for r in rows.select(contains_like(F.col("t"), "A\\")).collect()] == [True, False]
    assert [r[0] for r in rows.select(contains_like(F.col("t"), "a_b")).collect()] == [True, True]


def test_doubles_as_text_keep_every_digit(spark):
    from pyspark.sql.types import DoubleType
    from quire.functions.cells import cell_text
    from quire.operators.patch import _to_text
    values = [1e-20, 1e21, 1.2345678901234568e-05, 5e-05, -2.5e-7, 12345678.5, 1e7, 0.1, 3.0, -4.25e18]
    text = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double")
            .select(cell_text(F.col("v"), DoubleType())).collect()]
    assert [float(t) for t in text] == values and not any("E" in t or "e" in t for t in text)
    assert text == [_to_text(v, DoubleType()) for v in values]
    assert text[0] == "0." + "0" * 19 + "1" and text[1] == "1" + "0" * 21 + ".0"


def test_years_with_fewer_than_four_digits_are_dates(spark):
    from quire.functions.dates import safe_date
    rows = spark.createDataFrame([("871-01-01",), ("2020-02-30",), ("1999-12-31",)], "t string")
    assert [str(r[0]) for r in rows.select(safe_date(F.col("t")).cast("string")).collect()] == \
        ["0871-01-01", "None", "1999-12-31"]


def test_trigrams_are_three_code_points(spark):
    from quire.operators.text_index import trigram_table
    rows = spark.createDataFrame([("title", 1, "a\U0001F600bc"), ("title", 2, "ab")], "kind string, id bigint, text string")
    assert sorted(r.trigram for r in trigram_table(rows).collect()) == ["a\U0001F600b", "\U0001F600bc"]
