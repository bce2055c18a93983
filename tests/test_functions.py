"""Column functions on the edge cases the pipeline depends on."""

from lotlens.functions.columns import round_ratio, url_digits_id, url_last_segment, whole_amount
from lotlens.functions.quantiles import approx_percentiles, exact_percentiles


def test_url_parsing(spark):
    urls = ["https://h.example/lot/12?x=9", "https://h.example/lot/12/", "https://h.example/lot/12#top",
            "https://h.example/lot/", "no-slash-77", None, "https://h.example/lot/99999999999999999999999"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r["url"]: (r["d"], r["s"]) for r in df.select("url", url_digits_id("url").alias("d"), url_last_segment("url").alias("s")).collect()}
    assert got["https://h.example/lot/12?x=9"] == (12, "12?x=9")
    assert got["https://h.example/lot/12/"] == (None, "")
    assert got["https://h.example/lot/12#top"] == (None, "12#top")
    assert got["no-slash-77"] == (77, "no-slash-77")
    assert got[None] == (None, None)
    assert got["https://h.example/lot/99999999999999999999999"][0] is None  # too long for a bigint


def test_whole_amount(spark):
    cases = {" 1200 ": 1200, "1200.00": 1200, "\t300\n": 300, "1200 SEK": None, "12.5": None, "": None, "  ": None, "abc": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["a"] for r in df.select("v", whole_amount("v").alias("a")).collect()}
    assert got == cases


def test_round_ratio_is_exact_half_up(spark):
    df = spark.createDataFrame([(1, 8), (201, 200), (2, 3), (5, 0), (7, None)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()]
    assert got == [0.13, 1.01, 0.67, None, None]


def test_exact_percentiles_pick_actual_values(spark):
    prices = spark.createDataFrame([(p,) for p in [50, 100, 200, 300, 500, 900, None]], "lot_price long")
    row = exact_percentiles(prices, "lot_price", [0.5, 0.8], ["p50", "p80"]).first()
    assert (row["p50"], row["p80"]) == (200, 500)


def test_exact_percentiles_match_brute_force(spark):
    # Skewed made-up prices: one value holds a third of all rows.
    values = [7] * 3000 + list(range(1, 6001))
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    fracs = [0.1, 0.5, 0.8, 0.99]
    row = exact_percentiles(df, "v", fracs, ["a", "b", "c", "d"], accuracy=100).first()
    s = sorted(values)
    import math

    expect = [s[math.ceil(q * len(s)) - 1] for q in fracs]
    assert [row["a"], row["b"], row["c"], row["d"]] == expect


def test_approx_percentiles_within_rank_error(spark):
    values = list(range(1, 10001))
    df = spark.createDataFrame([(v,) for v in values], "v long")
    row = approx_percentiles(df, "v", [0.5], ["p"]).first()
    assert abs(row["p"] - 5000) <= 100 and row["p"] in values


def test_empty_percentiles_are_null(spark):
    df = spark.createDataFrame([], "v long")
    row = exact_percentiles(df, "v", [0.5], ["p"]).first()
    assert row is None or row["p"] is None


def test_backfill_key_fills_from_same_label(spark):
    from lotlens.operators.extract import backfill_key

    rows = [("a", 5), ("a", None), ("a", 3), ("b", None), (None, 9), (None, None), (None, 4)]
    df = spark.createDataFrame(rows, "label string, lot_id long")
    got = sorted(backfill_key(df, "lot_id", "label").collect(), key=lambda r: (str(r[0]), str(r[1])))
    assert sorted(((r[0], r[1]) for r in got), key=str) == sorted(
        [("a", 5), ("a", 3), ("a", 3), ("b", None), (None, 9), (None, 4), (None, 4)], key=str
    )
