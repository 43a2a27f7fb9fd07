"""The command line runs a report and the month load end to end."""

from __future__ import annotations

import os

from loanlens.__main__ import main


def test_report_and_month_load(spark, sf_small, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        _run(spark, sf_small, scratch)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _run(spark, sf_small, scratch):
    out = os.path.join(scratch, "state_kpis")
    assert main(["report", "state_kpis", "--root", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    table = os.path.join(scratch, "perf")
    assert main(["load-months", "--root", sf_small, "--table", table]) == 0
    assert any(d.startswith("yyyymm=") for d in os.listdir(table))
    assert main(["report", "no_such_report", "--root", sf_small, "--out", out]) == 2


def test_ingest_and_stream_commands(spark, sf_small, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        table, quarantine = os.path.join(scratch, "orig"), os.path.join(scratch, "quarantine")
        assert main(["ingest", "--root", sf_small, "--table", table, "--quarantine", quarantine]) == 0
        lines = spark.read.parquet(os.path.join(sf_small, "origination_lines.parquet")).count()
        assert spark.read.parquet(table).count() + (
            spark.read.parquet(quarantine).count() if os.path.exists(quarantine) else 0) == lines
        state = os.path.join(scratch, "cards")
        source = os.path.join(sf_small, "card_txns.parquet")
        assert main(["stream-cards", "--source", source, "--state", state]) == 0
        assert os.path.isdir(os.path.join(state, "checkpoint"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
