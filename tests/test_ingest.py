"""Raw origination ingest, the upsert merge and the month-partitioned performance layout."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loanlens.sources import origination_ingest as ingest
from loanlens.sources import origination_table as originations
from loanlens.sources import performance_layout as layout
from loanlens.sources.tables import ORIGINATION_COLUMNS, table_path


def _line(**over):
    """A well-formed 32-field record with selected fields replaced (made up for the test)."""
    base = dict(zip(ORIGINATION_COLUMNS, [
        "750", "201901", "N", "204812", "12345", "25", "1", "P", "80", "36", "250000", "80", "4.5",
        "R", "N", "FRM", "CA", "SF", "90210", "F19Q1000001", "P", "360", "2", "Seller A",
        "Servicer B", "", "", "9", "", "2", "N", "7"]))
    base.update(over)
    return "|".join(base[c] for c in ORIGINATION_COLUMNS)


@pytest.fixture()
def lines(spark):
    rows = [
        ("d1.txt", 1, _line()),
        ("d1.txt", 2, _line(original_dti_ratio="7x5", mi_pct="-", original_upb="", credit_score=" 700",
                            first_payment_date="2019-03-15", maturity_date="204913",
                            loan_sequence_number="F19Q1000002", seller_name="x" * 300)),
        ("d1.txt", 3, _line() + "|extra"),
        ("d1.txt", 4, "|".join(["1"] * 31)),
        ("d1.txt", 5, _line(servicer_name="New Servicer")),
        ("d1.txt", 6, ""),
    ]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


def test_typing_rules(spark, lines):
    out = {r["line_number"]: r for r in ingest.parsed_delivery.build(lines).collect()}
    assert sorted(out) == [1, 2, 5]
    good, junk = out[1], out[2]
    assert good["credit_score"] == 750 and good["original_interest_rate"] == 4.5
    assert str(good["first_payment_date"]) == "2019-01-01" and good["postal_code"] == 90210
    assert good["super_conforming_flag"] == "" and good["seller_name"] == "Seller A"
    assert junk["original_dti_ratio"] == 0 and junk["mi_pct"] == 0.0 and junk["original_upb"] == 0.0
    assert junk["credit_score"] == 700, "spaces around a number don't matter"
    assert str(junk["first_payment_date"]) == "2019-03-15" and junk["maturity_date"] is None
    assert len(junk["seller_name"]) == 300


@pytest.mark.parametrize("text,whole,decimal", [
    (" 12", 12, 12.0), ("12.0", 12, 12.0), ("1.5e1", 15, 15.0), ("-3", -3, -3.0), ("12.5", 0, 12.5), ("99999999999", 0, 99999999999.0),
    ("", 0, 0.0), ("N/A", 0, 0.0), ("7x5", 0, 0.0), ("1 2", 0, 0.0), (".", 0, 0.0),
])
def test_numbers(spark, text, whole, decimal):
    one = spark.createDataFrame([("d.txt", 1, _line(credit_score=text, original_upb=text))], "file_name string, line_number bigint, line string")
    row = ingest.parsed_delivery.build(one).first()
    assert (row["credit_score"], row["original_upb"]) == (whole, decimal)


def test_text_files_are_read_as_deliveries(spark, scratch):
    for name, rows in (("a.txt", [_line(), "short|line"]), ("b.txt", [_line(loan_sequence_number="F2")])):
        with open(os.path.join(scratch, name), "w") as out:
            out.write("\n".join(rows) + "\n")
    lines = ingest.read_text_delivery(spark, scratch)
    assert lines.count() == lines.select("line_number").distinct().count() == 3
    assert {(r["file_name"], r["loan_sequence_number"]) for r in ingest.parsed_delivery.build(lines).collect()} == {
        ("a.txt", "F19Q1000001"), ("b.txt", "F2")}


def test_load_jobs_share_one_table(spark, sf_small, scratch):
    root = _copy(spark, sf_small, scratch)
    stored = spark.read.parquet(table_path(root, "loan_originations")).count()
    accepted = [originations.origination_file_ingest(spark, root).count() for _ in range(2)]
    assert originations.current_originations(spark, root).count() == stored + accepted[0], "the same file is appended once"
    first = originations.origination_upsert(spark, root)
    loans = first.count()
    assert loans == first.select("loan_sequence_number").distinct().count()
    again = originations.origination_upsert(spark, root)
    assert again.count() == loans and first.exceptAll(again).isEmpty()
    originations.origination_file_ingest(spark, root)
    assert originations.current_originations(spark, root).count() == loans
    months = [layout.performance_month_load(spark, sf_small).count() for _ in range(2)]
    assert months[0] == months[1] == spark.read.parquet(table_path(sf_small, "loan_performance")).count()


def _copy(spark, root, scratch):
    """A table folder of its own, whose job state no other test shares."""
    for table in ("loan_originations", "origination_lines"):
        spark.read.parquet(table_path(root, table)).write.parquet(table_path(scratch, table))
    return scratch


def test_text_files_are_loaded_once(spark, sf_small, scratch):
    root = _copy(spark, sf_small, scratch)
    table = spark.read.parquet(table_path(root, "loan_originations"))
    known, before = table.first()["loan_sequence_number"], table.count()
    os.mkdir(f"{scratch}/in")

    def write(name, text):
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)

    # Names, loans and lines are made up for this test.
    write("a b+c%20é.txt", "\r\n".join([_line(), _line(), "", "short|line", _line(loan_sequence_number=known), _line(loan_sequence_number="")]))
    write("second.txt", _line() + "\r" + _line(seller_name='"open quote') + "\n\n")
    write("bad.txt", " \nx|y\n")
    write("empty.txt", "\n\n")
    want = {"a b+c%20é.txt": (5, 4, 1, 1, 2), "second.txt": (2, 2, 0, 0, 1), "bad.txt": (2, 0, 2, 0, 0)}
    for _ in range(2):
        report = originations.load_text_files(spark, root, f"{scratch}/in")
        assert {r[0]: tuple(r)[1:] for r in report.collect()} == want and report.count() == 3
        assert originations.current_originations(spark, root).count() == before + 6
    rejected = spark.read.parquet(f"{originations.loads(spark, root)[0]}/quarantine")
    assert {(r["file_name"], r["line"]) for r in rejected.collect()} == {("a b+c%20é.txt", "short|line"), ("bad.txt", " "), ("bad.txt", "x|y")}

    write("second.txt", _line(loan_sequence_number="F-new"))  # corrected content under the old name
    again = {r[0]: tuple(r)[1:] for r in originations.load_text_files(spark, root, f"{scratch}/in/second.txt").collect()}
    assert again == {"second.txt": (1, 1, 0, 0, 1)}
    assert originations.current_originations(spark, root).count() == before + 7
    write("worse.txt", "x")
    with pytest.raises(ingest.RejectedLinesError):
        originations.load_delivery(spark, root, ingest.read_text_delivery(spark, f"{scratch}/in/worse.txt"), fail_on_reject=True)
    assert len(originations.loads(spark, root)) == 2


def test_an_interrupted_load_adds_nothing(spark, sf_small, scratch, monkeypatch):
    root = _copy(spark, sf_small, scratch)
    before = originations.current_originations(spark, root).count()
    write, calls = originations.clustered, []

    def stop(rows):
        if not calls:
            calls.append(write(rows).write.parquet(f"{originations.storage.new_folder(spark, originations.JOB, table_path(root, 'loan_originations'))}/added"))
            raise KeyboardInterrupt
        return write(rows)

    monkeypatch.setattr(originations, "clustered", stop)
    with pytest.raises(KeyboardInterrupt):
        originations.origination_file_ingest(spark, root)
    assert originations.current_originations(spark, root).count() == before
    accepted = originations.origination_file_ingest(spark, root).count()
    assert originations.current_originations(spark, root).count() == before + accepted


def test_ingest_job_quarantines_and_appends(spark, lines, scratch):
    table, quarantine = os.path.join(scratch, "orig"), os.path.join(scratch, "quarantine")
    report = ingest.ingest_delivery(lines, table, quarantine)
    assert report == ingest.IngestReport(lines_read=6, accepted=3, rejected=3)
    rejected = {(r["line_number"], r["field_count"]) for r in spark.read.parquet(quarantine).collect()}
    assert rejected == {(3, 33), (4, 31), (6, 1)}
    stored = spark.read.parquet(table)
    assert stored.columns == ORIGINATION_COLUMNS and stored.count() == 3


def test_ingest_can_fail_on_reject(spark, lines, scratch):
    table = os.path.join(scratch, "orig")
    with pytest.raises(ingest.RejectedLinesError):
        ingest.ingest_delivery(lines, table, os.path.join(scratch, "q"), fail_on_reject=True)
    assert not os.path.exists(table)


def test_upsert_delivery_wins_and_rerun_is_stable(spark, lines, scratch, sf_small):
    stored = spark.read.parquet(table_path(sf_small, "loan_originations"))
    # Put the delivered loan into the stored table so the merge has something to replace.
    seeded = stored.unionByName(ingest.parsed_delivery.build(lines)
                                .where(F.col("line_number") == 1).select(*ORIGINATION_COLUMNS))
    seeded_path = os.path.join(scratch, "stored")
    seeded.write.parquet(seeded_path)
    out1, out2 = os.path.join(scratch, "v1"), os.path.join(scratch, "v2")
    ingest.upsert_delivery(spark, seeded_path, lines, out1, os.path.join(scratch, "q"))
    merged = spark.read.parquet(out1)
    assert merged.count() == merged.select("loan_sequence_number").distinct().count()
    assert merged.count() == stored.select("loan_sequence_number").distinct().count() + 2
    row = merged.where(F.col("loan_sequence_number") == "F19Q1000001").first()
    assert row["servicer_name"] == "New Servicer", "the latest delivered line wins"
    ingest.upsert_delivery(spark, out1, lines, out2, os.path.join(scratch, "q2"))
    again = spark.read.parquet(out2)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_month_layout_replaces_only_rewritten_months(spark, sf_small, scratch):
    perf = layout.month_tagged_performance(spark, sf_small)
    path = os.path.join(scratch, "perf")
    layout.write_months(perf, path)
    months = sorted(r[0] for r in perf.select("yyyymm").distinct().collect())
    folders = sorted(d for d in os.listdir(path) if d.startswith("yyyymm="))
    assert folders == [f"yyyymm={m}" for m in months]
    first = months[0]
    layout.write_months(perf.where(F.col("yyyymm") == first), path)
    back = spark.read.parquet(path)
    assert back.count() == perf.count(), "rewriting a month must not duplicate or drop rows"
    one = spark.read.parquet(os.path.join(path, f"yyyymm={first}"))
    keys = [(r[0], r[1]) for r in one.select("monthly_reporting_period", "loan_sequence_number").collect()]
    assert keys == sorted(keys), "rows are sorted by month then loan within the partition"


@pytest.mark.parametrize("query,sql", [
    (originations.origination_file_ingest, originations.ORIGINATION_FILE_INGEST_SQL),
    (originations.origination_upsert, originations.ORIGINATION_UPSERT_SQL),
], ids=["ingest", "upsert"])
def test_delivery_with_malformed_lines_matches_sql(spark, query, sql):
    from tests.conftest import data_root
    from tests.oracle import assert_same, duck
    root = os.path.join(data_root(), "sf0.1")
    assert_same(query(spark, root), duck(root), sql)
