"""Hand-worked cases for the dictionary, keyword and funnel rules."""

import pytest
from pyspark.sql import functions as F

from adlens.operators.funnel import event_measures
from adlens.operators.tags import filter_keywords, keyword_tags
from adlens.sources.dictionaries import app_dictionary


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")


def test_app_dictionary_rules(spark):
    # made-up dictionary lines: repeats, a short line, a name holding a space, a trailing separator
    lines = _lines(
        spark,
        ["1\tNews\tx\ty\tapp1", "3\tShort\tx", "4\tMy App\tx\ty\tapp4", "5\tTail\tx\ty\t", "2\tNews2\tx\ty\tapp1", "", "6\tCR\tx\ty\tapp6\r"],
    )
    dropped = dict(map(tuple, app_dictionary(lines).collect()))
    assert dropped == {"app1": "News2", "y": "My", "app6": "CR"}
    kept = dict(map(tuple, app_dictionary(lines, keep_trailing=True).collect()))
    assert kept == {"app1": "News2", "y": "My", "": "Tail", "app6": "CR"}


def test_app_dictionary_carriage_return_is_a_separator(spark):
    lines = _lines(spark, ["6\tCR\tx\ty\tapp6\r"])
    assert dict(map(tuple, app_dictionary(lines).collect())) == {"app6": "CR"}
    assert dict(map(tuple, app_dictionary(lines, keep_trailing=True).collect())) == {"app6": "CR"}


@pytest.mark.parametrize(
    "mode,expected", [("exclude", ["Kabc", "Kabc", "Kabcdefgh"]), ("include", ["Kspam"])]
)
def test_keyword_rules(spark, mode, expected):
    log = spark.createDataFrame([("s", "ab|abc|spam|abc|abcdefgh|abcdefghi|"), ("t", None)], "sessionid string, keywords string")
    stop = spark.createDataFrame([("spam",)], "word string")
    got = sorted(r.tag for r in keyword_tags(log, stop, mode).collect())
    assert got == expected


def test_keywords_are_case_and_space_sensitive(spark):
    log = spark.createDataFrame([("s", "Spam|spam| ab|😀😀😀")], "sessionid string, keywords string")
    stop = spark.createDataFrame([("spam",)], "word string")
    assert sorted(r.keyword for r in filter_keywords(log, stop).collect()) == [" ab", "Spam", "😀😀😀"]


# (requestmode, processnode, iseffective) -> raw, valid, ad, impressions, clicks per rule set.
FUNNEL_TRUTH = [
    ((1, 1, 1), {"regional": (1, 0, 0, 1, 1), "terminal": (1, 0, 0, 1, 1), "strict": (1, 0, 0, 0, 0)}),
    ((1, 2, 1), {"regional": (1, 1, 0, 1, 1), "terminal": (1, 1, 0, 1, 1), "strict": (1, 1, 0, 0, 0)}),
    ((1, 3, 0), {"regional": (1, 1, 1, 1, 1), "terminal": (1, 1, 1, 1, 1), "strict": (1, 1, 1, 0, 0)}),
    ((1, 4, 1), {"regional": (0, 0, 0, 1, 1), "terminal": (1, 0, 0, 1, 1), "strict": (0, 0, 0, 0, 0)}),
    ((2, 3, 1), {"regional": (0, 0, 0, 1, 0), "terminal": (1, 0, 0, 1, 0), "strict": (0, 0, 0, 1, 0)}),
    ((3, 3, 1), {"regional": (0, 0, 0, 0, 1), "terminal": (1, 0, 0, 0, 1), "strict": (0, 0, 0, 0, 1)}),
    ((2, 3, 0), {"regional": (0, 0, 0, 1, 1), "terminal": (1, 0, 0, 1, 1), "strict": (0, 0, 0, 0, 0)}),
]

# (iseffective, isbilling, isbid, iswin, adorderid) -> bids, wins, win_amount, payment_amount
AUCTION_TRUTH = [
    ((1, 1, 1, 1, 7), (1, 1, 2.5, 1.5)),
    ((1, 1, 1, 1, 0), (1, 0, 0.0, 0.0)),
    ((1, 1, 1, 0, 7), (1, 0, 0.0, 0.0)),
    ((1, 1, 0, 1, 7), (0, 0, 0.0, 0.0)),
    ((1, 0, 1, 1, 7), (0, 0, 0.0, 0.0)),
    ((0, 1, 1, 1, 7), (0, 0, 0.0, 0.0)),
]

SCHEMA = (
    "sessionid string, requestmode int, processnode int, iseffective int, isbilling int, isbid int, "
    "iswin int, adorderid int, winprice double, adpayment double"
)


@pytest.mark.parametrize("rules", ["regional", "terminal", "strict"])
def test_request_and_engagement_truth_table(spark, rules):
    rows = [(str(i), m, p, e, 0, 0, 0, 0, 0.0, 0.0) for i, ((m, p, e), _) in enumerate(FUNNEL_TRUTH)]
    got = {
        r.sessionid: (r.raw_requests, r.valid_requests, r.ad_requests, r.impressions, r.clicks)
        for r in event_measures(spark.createDataFrame(rows, SCHEMA), rules).collect()
    }
    assert got == {str(i): want[rules] for i, (_, want) in enumerate(FUNNEL_TRUTH)}


def test_auction_truth_table(spark):
    rows = [(str(i), 1, 1, e, b, d, w, o, 2500.0, 1500.0) for i, ((e, b, d, w, o), _) in enumerate(AUCTION_TRUTH)]
    for rules in ("regional", "terminal", "strict"):
        got = {
            r.sessionid: (r.bids, r.wins, r.win_amount, r.payment_amount)
            for r in event_measures(spark.createDataFrame(rows, SCHEMA), rules).collect()
        }
        assert got == {str(i): want for i, (_, want) in enumerate(AUCTION_TRUTH)}


def test_non_finite_prices_count_zero(spark):
    rows = [("a", 1, 1, 1, 1, 1, 1, 7, float("nan"), float("inf")), ("b", 1, 1, 1, 1, 1, 1, 7, -2000.0, None)]
    got = {r.sessionid: (r.win_amount, r.payment_amount) for r in event_measures(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"a": (0.0, 0.0), "b": (-2.0, 0.0)}


def test_text_file_readers(spark, out_dir):
    from adlens.sources.dictionaries import read_app_dictionary, read_stop_words

    # made-up dictionary and stop list files
    with open(f"{out_dir}/apps.txt", "w") as f:
        f.write("1\tNews\tx\ty\tapp1\n2\tNews2\tx\ty\tapp1\n5\tTail\tx\ty\t\n")
    with open(f"{out_dir}/stop.txt", "w") as f:
        f.write("spam\nspam\nSpam \n\n")
    assert dict(map(tuple, read_app_dictionary(spark, f"{out_dir}/apps.txt").collect())) == {"app1": "News2"}
    assert dict(map(tuple, read_app_dictionary(spark, f"{out_dir}/apps.txt", keep_trailing=True).collect())) == {
        "app1": "News2",
        "": "Tail",
    }
    assert sorted(r.word for r in read_stop_words(spark, f"{out_dir}/stop.txt").collect()) == ["", "Spam ", "spam"]


def test_raw_log_text_round_trip(spark, out_dir):
    from adlens.schema import EVENT_SCHEMA
    from adlens.sources import raw_log

    # made-up raw lines: one full event, one cut short, one with a shifted quoted comma
    fields = [f.name if f.dataType.simpleString() == "string" else "7" for f in EVENT_SCHEMA.fields]
    full = ",".join(fields)
    shifted = full.replace("title", '"a,b"', 1)
    with open(f"{out_dir}/log.txt", "w") as f:
        f.write("\n".join([full, "a,b,c", shifted]) + "\n")
    lines = raw_log.read_raw_log(spark, f"{out_dir}/log.txt")
    events = raw_log.typed_events(lines)
    raw_log.write_events(events, f"{out_dir}/events")
    back = spark.read.parquet(f"{out_dir}/events").collect()
    assert len(back) == 2
    exact = [r for r in back if r.title == "title"][0]
    assert exact.sessionid == "sessionid" and exact.adorderid == 7 and exact.adprice == 7.0
    moved = [r for r in back if r.title == '"a'][0]
    assert moved.keywords == 'b"'
    assert [r.n_fields for r in raw_log.rejected_lines(lines).collect()] == [3]


def test_measure_groups_and_labels(spark):
    from adlens.functions.labels import decode_dimensions
    from adlens.operators.funnel import auction_measures, engagement_measures, request_measures

    rows = [("a", 1, 3, 1, 1, 1, 1, 7, 2500.0, 1500.0)]
    log = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"devicetype": F.lit(2), "client": F.lit(9), "mediatype": F.lit(0)}
    )
    r = decode_dimensions(auction_measures(engagement_measures(request_measures(log), "strict"))).collect()[0]
    assert (r.raw_requests, r.valid_requests, r.ad_requests, r.impressions, r.clicks) == (1, 1, 1, 0, 0)
    assert (r.bids, r.wins, r.win_amount, r.payment_amount) == (1, 1, 2.5, 1.5)
    assert (r.device_type, r.os, r.media) == ("平板", "其它", "爱奇艺")


def test_custom_taggers_join_the_bag(spark):
    from functools import partial

    from adlens.operators.tags import event_tags, keyword_tags, os_tags, union_tags

    log = spark.createDataFrame([("s", "abc|spam", 1)], "sessionid string, keywords string, client int")
    stop = spark.createDataFrame([("spam",)], "word string")
    bag = union_tags(log, [os_tags, partial(keyword_tags, stop_words=stop)])
    assert sorted(r.tag for r in bag.collect()) == ["D00010001", "Kabc"]
