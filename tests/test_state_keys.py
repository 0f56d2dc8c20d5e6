"""Spellings of states matched to codes, on rows made up for the test and on whole feeds."""

import os
from collections import Counter

from pyspark.sql import functions as F

from starmart.plans import state_keys as K
from starmart.plans import tables as T
from starmart.plans import warehouse as W
from starmart.sources.feeds import AIRPORTS, ARRIVALS, DEMOGRAPHICS, TEMPERATURES, read_feeds


def test_spellings(spark):
    feeds = {
        DEMOGRAPHICS: spark.createDataFrame(
            [("GA", "Georgia"), (" ga", "GEORGIA "), ("TX", "Texas"), ("XA", "Twice"), ("XB", "twice"), (None, "Codeless"), ("ZZ", None)],
            "state_code string, state_name string",
        ),
        ARRIVALS: spark.createDataFrame([("GA",), ("GA",), ("ga ",), ("Georgia",), ("zz",), ("",), (None,)], "i94addr string"),
        AIRPORTS: spark.createDataFrame(
            [("US", "US-TX"), ("US", "US-tx"), ("US", "US-QQ"), ("CA", "CA-TX")], "iso_country string, iso_region string"
        ).select("*", *(F.lit(None).cast("string").alias(c) for c in ("ident", "type", "name", "elevation_ft", "municipality", "coordinates"))),
        TEMPERATURES: spark.createDataFrame(
            [
                ("Georgia (State)", "United States"), ("\tgeorgia", " united states"), ("Texas", "Mexico"), ("Twice", "United States"),
                ("Codeless", "United States"), ("Nowhere (State)", "United States"), (None, "United States"),
            ],
            "State string, Country string",
        ),
    }
    got = {(t, v): (n, code) for t, v, n, code in K.match_states(feeds).collect()}
    assert got == {
        (ARRIVALS, "GA"): (2, "GA"), (ARRIVALS, "ga "): (1, "GA"), (ARRIVALS, "Georgia"): (1, None),
        (ARRIVALS, "zz"): (1, "ZZ"), (ARRIVALS, ""): (1, None),
        (AIRPORTS, "TX"): (1, "TX"), (AIRPORTS, "tx"): (1, "TX"), (AIRPORTS, "QQ"): (1, None),
        (TEMPERATURES, "Georgia (State)"): (1, "GA"), (TEMPERATURES, "\tgeorgia"): (1, "GA"), (TEMPERATURES, "Twice"): (1, None),
        (TEMPERATURES, "Codeless"): (1, None), (TEMPERATURES, "Nowhere (State)"): (1, None),
    }


def test_stored_tables_keep_their_rows_and_gain_codes(spark, data_root, workdir):
    feeds = read_feeds(spark, os.path.join(data_root, "odd"))
    matches = {(r[0], r[1]): r[3] for r in K.conform_states(spark, feeds, workdir).collect()}
    build = {
        W.IMMIGRATION: T.build_arrivals(feeds[ARRIVALS]),
        W.AIRPORT_TABLE: T.build_airports(feeds[AIRPORTS]),
        W.WEATHER_TABLE: T.build_weather(feeds[TEMPERATURES]),
    }
    for spec, (feed, column) in K.STATE_COLUMNS.items():
        expected = Counter((r[0], matches.get((feed, r[0]))) for r in build[spec].select(column).collect())
        got = Counter(map(tuple, K.read_conformed(spark, workdir, spec).select(column, K.MATCHED_CODE).collect()))
        assert got == expected and any(code for _, code in got)


def test_airports_are_written_by_several_tasks(spark, sf_small, workdir):
    K.conform_states(spark, read_feeds(spark, sf_small), workdir)
    files = K.read_conformed(spark, workdir, W.AIRPORT_TABLE).inputFiles()
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 1  # the number of the task
