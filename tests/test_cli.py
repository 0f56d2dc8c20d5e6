"""The command line runs reports and loads in the current session."""

import os

import pytest

from starmart.__main__ import main


def test_report_command_writes_parquet(spark, sf_small, workdir):
    out = os.path.join(workdir, "top_ports")
    main(["report", "top_ports", "--feeds", sf_small, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert 10 <= len(rows) and min(r["port_rank"] for r in rows) == 1


def test_load_and_refresh_commands(spark, sf_small, workdir):
    main(["load", "--feeds", sf_small, "--root", workdir])
    assert sorted(os.listdir(workdir)) == ["airport", "demographics", "immigration", "time", "weather"]
    main(["refresh", "--feeds", sf_small, "--root", workdir, "--year", "2016", "--month", "4"])


def test_reload_and_compact_commands(spark, sf_small, workdir, capsys):
    main(["reload", "--feeds", sf_small, "--root", workdir])
    assert sorted(os.listdir(workdir)) == ["airport", "commits", "demographics", "immigration", "time", "weather"]
    main(["compact", "--root", workdir])
    assert "files_after" in capsys.readouterr().out


def test_unknown_report_is_rejected(sf_small, workdir):
    with pytest.raises(SystemExit):
        main(["report", "no_such_report", "--feeds", sf_small, "--out", workdir])
