"""CSV and Parquet readers for the raw feeds (files written by the test)."""

import os

import pytest

from starmart.sources import feeds


def test_csv_strings_with_declared_schema(spark, workdir):
    # Made-up airport rows for the test; the header order differs from the schema.
    path = os.path.join(workdir, "airports.csv")
    with open(path, "w") as fh:
        fh.write("name,ident,type,iso_country,coordinates,elevation_ft\n")
        fh.write('"Field One",K1,small_airport,US,"40.5, -70.25",12\n')
        fh.write("Field Two,K2,heliport,,,\n")
    df = feeds.scan_csv_strings(spark, path, feeds.AIRPORTS_SCHEMA)
    assert df.schema == feeds.AIRPORTS_SCHEMA
    rows = {r["ident"]: r for r in df.collect()}
    assert rows["K1"]["coordinates"] == "40.5, -70.25" and rows["K1"]["name"] == "Field One"
    assert rows["K2"]["iso_country"] is None and rows["K2"]["elevation_ft"] is None
    assert rows["K1"]["gps_code"] is None


def test_semicolon_csv_typed_by_name(spark, workdir):
    # Made-up demographics rows for the test, with the feed's original header names.
    path = os.path.join(workdir, "demo.csv")
    header = list(feeds.DEMOGRAPHICS_CSV_HEADER)
    with open(path, "w") as fh:
        fh.write(";".join(header) + "\n")
        fh.write("Aldton;Elbar;31.5;100;110;210;7;20;2.5;EB;Group A;40\n")
        fh.write("Aldton ;Elbar;;100;110;210;7;20;2.5;EB;Group B;\n")
    df = feeds.scan_csv_inferred(spark, path, sep=";", schema=feeds.DEMOGRAPHICS_SCHEMA, rename=feeds.DEMOGRAPHICS_CSV_HEADER)
    assert df.schema == feeds.DEMOGRAPHICS_SCHEMA
    rows = sorted(df.collect(), key=lambda r: r["race"])
    assert rows[0]["median_age"] == 31.5 and rows[0]["count"] == 40
    assert rows[1]["city"] == "Aldton " and rows[1]["median_age"] is None and rows[1]["count"] is None


def test_inferred_csv_without_schema(spark, workdir):
    path = os.path.join(workdir, "inferred.csv")
    with open(path, "w") as fh:
        fh.write("City;Count\nAldton;3\n")
    df = feeds.scan_csv_inferred(spark, path, sep=";", rename=feeds.DEMOGRAPHICS_CSV_HEADER)
    assert dict(df.dtypes) == {"city": "string", "count": "int"}


def test_join_path_handles_slashes():
    assert feeds.join_path("s3a://bucket/root/", "immigration") == "s3a://bucket/root/immigration"
    assert feeds.join_path("/data", "/a/", "b") == "/data/a/b"


def test_published_feeds_keep_quotes_breaks_and_blanks(spark, workdir):
    # Made-up rows with every character that CSV treats in a special way.
    names = ['Field "One", north', "two\nlines", " outer blanks ", "a;b", 'ends with "']
    spark.createDataFrame([(1.0,)], "cicid double").write.parquet(os.path.join(workdir, "i94_arrivals.parquet"))
    quoted = ['"' + n.replace('"', '""') + '"' for n in names]
    with open(os.path.join(workdir, "airport_codes.csv"), "w") as fh:
        fh.write("coordinates,municipality,iso_region,iso_country,elevation_ft,name,type,ident\n")
        fh.writelines(f'"1.5, 2.5",,US-EB,US,7,{q},heliport,K{n}\n' for n, q in enumerate(quoted))
    with open(os.path.join(workdir, "city_demographics.csv"), "w") as fh:
        fh.write(";".join(feeds.DEMOGRAPHICS_CSV_HEADER) + '\n"Ald;ton";Elbar;31.5;1;2;3;4;5;2.5;EB;Group A;40\n')
    path = os.path.join(workdir, "state_temperatures.csv")
    with open(path, "w") as fh:
        fh.write("dt,AverageTemperature,AverageTemperatureUncertainty,State,Country\n2013-01-01,1.5,0.1,Elbar,United States\n")
    found = feeds.read_published_feeds(spark, workdir)
    assert {name: df.schema for name, df in found.items() if name != feeds.ARRIVALS} == {
        name: feeds.FEED_SCHEMAS[name] for name in feeds.NEEDED
    }
    airports = {r["ident"]: r for r in found[feeds.AIRPORTS].collect()}
    assert [airports[f"K{n}"]["name"] for n in range(len(names))] == names
    assert airports["K0"]["coordinates"] == "1.5, 2.5" and airports["K0"]["municipality"] is None
    assert found[feeds.DEMOGRAPHICS].first()["city"] == "Ald;ton"
    with open(path, "w") as fh:
        fh.write("dt,AverageTemperature,State,Country\n2013-01-01,1.5,Elbar,United States\n")
    with pytest.raises(feeds.MissingColumnError, match="AverageTemperatureUncertainty"):
        feeds.read_published_feeds(spark, workdir)
