from pyspark.sql import functions as F

from lakeforge.functions.text import NULL_TOKENS, normalise_missing, strip_ws, title_case


def test_title_case_and_strip(spark):
    values = ["UK", "guinea-bissau", "CÔTE D'IVOIRE", "  åland islands\t", "\xa0New Zealand\t", "", None, "3rd-x"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(strip_ws(title_case(F.col("c")))).collect()]
    assert got == ["Uk", "Guinea-Bissau", "Côte D'Ivoire", "Åland Islands", "New Zealand", "", None, "3Rd-X"]


def test_strip_removes_unicode_spaces_only_at_ends(spark):
    df = spark.createDataFrame([("　 a b \x1f",)], "c string")
    assert df.select(strip_ws(F.col("c"))).first()[0] == "a b"


def test_null_tokens_and_nan(spark):
    rows = [(t, 1.0) for t in NULL_TOKENS] + [("ok", float("nan")), (" NA", 2.0)]
    df = normalise_missing(spark.createDataFrame(rows, "s string, d double"))
    got = df.collect()
    assert all(r[0] is None for r in got[: len(NULL_TOKENS)])
    assert got[-2][1] is None
    assert got[-1][0] == " NA"
