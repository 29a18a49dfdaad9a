"""CSV round trips, access-log batches and streams that must equal batch results."""

from __future__ import annotations

import collections
import csv
import datetime as dt
import glob
import os
import random

from helpers import ADJUSTMENTS, LOGINS, STORED, D, invoice, invoices_df, item
from notaspark.operators import access as A
from notaspark.operators import ledger as L
from notaspark.operators import reports as R
from notaspark import jobs
from notaspark.plans import exports as E
from notaspark.plans.access_log import AccessLogTable
from notaspark.streaming import access_streams as AS
from notaspark.streaming import ledger_streams as LS
from notaspark.streaming.sinks import file_stream


def read_csv_folder(path):
    rows = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as fh:
            rows.extend(list(csv.reader(fh, delimiter=";", quotechar='"'))[1:])
    return rows


def test_financial_csv_round_trip_and_empty_period(spark, workdir):
    # Names with a separator, quotes and spaces, made up for the test.
    inv = invoices_df(spark, [
        invoice("k1", "2024-02-01T09:30:00", "entrada", 'Casa "Boa"; Ltda', "1", "1234.5", []),
        invoice("k2", "2024-02-01T08:00:00", "saida", "  Espaços  ", "2", "0.1", []),
    ])
    ents = L.build_entities(inv)
    rows = E.export_financial_csv(inv, ents, f"{workdir}/fin", "2024-01-01", "2024-12-31")
    assert [tuple(r) for r in rows.collect()] == [
        ("k2", "2024-02-01T08:00:00", "saida", "  Espaços  ", "0.10"),
        ("k1", "2024-02-01T09:30:00", "entrada", 'Casa "Boa"; Ltda', "1234.50")]
    assert read_csv_folder(f"{workdir}/fin") == [list(r) for r in rows.collect()]
    header = open(sorted(glob.glob(f"{workdir}/fin/part-*.csv"))[0], encoding="utf-8").readline()
    assert header.strip() == "key;date;type;entity;total"
    raw = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{workdir}/fin/part-*"))
    assert '"Casa ""Boa""; Ltda"' in raw
    E.export_financial_csv(inv, ents, f"{workdir}/none", "2030-01-01", "2030-12-31")
    assert not os.path.exists(f"{workdir}/none")


def test_history_csv_has_no_key_column(spark, workdir):
    inv = invoices_df(spark, [invoice("k1", "2024-03-05T10:00:00", "saida", "Cliente", "9",
                                      "10", [])])
    hist = R.movement_history(inv, L.build_entities(inv), note_type="saida")
    rows = E.export_history_csv(hist, f"{workdir}/hist")
    assert [tuple(r) for r in rows.collect()] == [("k1", "2024-03-05", "saida", "Cliente",
                                                   "10.00")]
    assert read_csv_folder(f"{workdir}/hist") == [["2024-03-05", "saida", "Cliente", "10.00"]]


def test_access_log_batches_are_appended_once(spark, workdir):
    t = dt.datetime(2024, 1, 1)
    attempts = spark.createDataFrame([("a", t, False), ("a", t, False), ("", t, True)], LOGINS)
    table = AccessLogTable(spark, f"{workdir}/log")
    assert table.append(attempts, 1)
    assert not table.append(attempts, 1)
    assert table.append(attempts, 2)
    assert table.appended_batches() == [1, 2]
    assert table.read().count() == 6


def _stage(df, folder, runs_col):
    """Write each run as its own file, in run order, for a file stream to pick up."""
    os.makedirs(folder, exist_ok=True)
    runs = sorted(r[0] for r in df.select(runs_col).distinct().collect())
    for i, run in enumerate(runs):
        df.where(df[runs_col] == run).coalesce(1).write.parquet(f"{folder}-tmp/{i}")
        part = glob.glob(f"{folder}-tmp/{i}/part-*.parquet")[0]
        os.link(part, f"{folder}/run-{i:04d}.parquet")
        os.utime(f"{folder}/run-{i:04d}.parquet", (1_000_000 + i, 1_000_000 + i))


def test_streaming_totals_and_stock_equal_batch_and_resume(spark, workdir):
    rows = []
    for b in range(1, 5):
        for j in range(5):
            rows.append(invoice(f"b{b}n{j}", f"202{3 + j % 2}-0{1 + j}-01T10:00:00",
                                "entrada" if j % 2 else "saida", "X", str(j), f"{b}.{j}0",
                                [item(1, f"P{j}", "D", str(b + j), "1", "1")], batch=b))
    inv = invoices_df(spark, rows)
    adj = spark.createDataFrame([(1, 2, "P1", "D", "5", dt.datetime(2024, 1, 1)),
                                 (2, 3, "Q", "D", "0", dt.datetime(2024, 1, 1))], ADJUSTMENTS)
    _stage(inv, f"{workdir}/inv", "batch_id")
    _stage(adj, f"{workdir}/adj", "batch_id")
    stream = file_stream(spark, f"{workdir}/inv", STORED)
    LS.start_monthly_totals(stream, f"{workdir}/ck1", f"{workdir}/out1").awaitTermination()
    got = collections.Counter(tuple(r) for r in LS.read_monthly_totals(spark, f"{workdir}/out1")
                              .collect())
    assert got == collections.Counter(tuple(r) for r in R.monthly_financial_summary(inv)
                                      .collect())
    # Resume: a second start of the same query reads nothing new and changes nothing.
    LS.start_monthly_totals(file_stream(spark, f"{workdir}/inv", STORED), f"{workdir}/ck1",
                            f"{workdir}/out1").awaitTermination()
    again = collections.Counter(tuple(r) for r in LS.read_monthly_totals(
        spark, f"{workdir}/out1").collect())
    assert again == got
    LS.start_stock_balances(file_stream(spark, f"{workdir}/inv", STORED),
                            file_stream(spark, f"{workdir}/adj", ADJUSTMENTS),
                            f"{workdir}/ck2", f"{workdir}/out2").awaitTermination()
    stock = {r["product_code"]: r["stock_quantity"]
             for r in LS.read_stock_balances(spark, f"{workdir}/out2").collect()}
    assert stock == {r["product_code"]: r["stock_quantity"]
                     for r in L.stock_balances(inv, adj).collect()}
    assert stock["P1"] == sum(D(b + 1) for b in range(1, 5)) + D(5)


def _state_parts(spark, start, checkpoint):
    """Parts of a stream's state when the session is set for large shuffles."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "40")
    try:
        start().awaitTermination()
        assert spark.conf.get(setting) == "40"
    finally:
        spark.conf.set(setting, before)
    return len(glob.glob(f"{checkpoint}/state/0/[0-9]*"))


def test_stock_state_has_few_parts(spark, workdir):
    inv = invoices_df(spark, [invoice("n", "2023-01-01T10:00:00", "entrada", "X", "1", "1.00",
                                      [item(1, "P", "D", "2", "1", "1")], batch=1)])
    inv.write.parquet(f"{workdir}/inv")
    # Only these columns have to arrive.
    stream = file_stream(spark, f"{workdir}/inv", "note_type string, items array<struct<product_code:string,quantity:decimal(15,4)>>")
    assert _state_parts(spark, lambda: LS.start_stock_balances(
        stream, None, f"{workdir}/ck", f"{workdir}/out"), f"{workdir}/ck") == LS.PRODUCT_PARTITIONS
    assert [tuple(r) for r in LS.read_stock_balances(spark, f"{workdir}/out").collect()] == [("P", D(2))]


def test_state_of_monthly_totals_has_few_parts(spark, workdir):
    inv = invoices_df(spark, [invoice("n", "2023-01-01T10:00:00", "entrada", "X", "1", "1.00", [], batch=1)])
    inv.write.parquet(f"{workdir}/inv")
    assert _state_parts(spark, lambda: LS.start_monthly_totals(
        file_stream(spark, f"{workdir}/inv", STORED), f"{workdir}/ck", f"{workdir}/out"), f"{workdir}/ck") == LS.MONTH_PARTITIONS
    assert [r["entrada"] for r in LS.read_monthly_totals(spark, f"{workdir}/out").collect()] == [D(1)]


def test_streaming_lockouts_revise_late_attempts(spark, workdir):
    t0 = dt.datetime(2024, 1, 1, 8)
    early = [("bob", t0 + dt.timedelta(seconds=s), False) for s in (0, 1)]
    late = [("bob", t0 + dt.timedelta(seconds=2), False), ("eve", t0, False)]
    parts = spark.createDataFrame([(u, t, s, 0) for u, t, s in early]
                                  + [(u, t, s, 1) for u, t, s in late],
                                  "username string, ts timestamp_ntz, success boolean, part int")
    _stage(parts, f"{workdir}/log", "part")
    stream = file_stream(spark, f"{workdir}/log", parts.schema)
    AS.start_lockouts(stream, f"{workdir}/ck", f"{workdir}/out").awaitTermination()
    got = sorted(tuple(r) for r in AS.read_lockouts(spark, f"{workdir}/out").collect())
    want = sorted(tuple(r) for r in A.failed_login_streaks(parts.drop("part")).collect())
    assert got == want and len(got) == 1


def test_streaming_lockouts_match_batch_with_late_and_repeated_attempts(spark, workdir):
    rng = random.Random(4)
    t0 = dt.datetime(2024, 2, 1)
    rows = []
    for i in range(600):
        user = rng.choice(["admin", "admin", "admin", "x", "y"])
        t = t0 + dt.timedelta(seconds=rng.randrange(0, 6 * 3600))
        rows.append((user, t, rng.random() < 0.35, rng.randrange(5)))
    rows += [(u, t, s, 4) for u, t, s, _ in rows[:40]]      # repeats arriving last
    # One run of failures over several hours, whose first part arrives last.
    rows += [("z", t0 + dt.timedelta(minutes=25 * i), i == 11, 4 - i // 4) for i in range(16)]
    rows += [("admin", t0 + dt.timedelta(seconds=7), s, 3) for s in (False, True)]
    parts = spark.createDataFrame(rows, "username string, ts timestamp_ntz, success boolean, "
                                        "part int")
    _stage(parts, f"{workdir}/log", "part")
    AS.start_lockouts(file_stream(spark, f"{workdir}/log", parts.schema), f"{workdir}/ck",
                      f"{workdir}/out").awaitTermination()
    got = collections.Counter(tuple(r) for r in AS.read_lockouts(spark, f"{workdir}/out").collect())
    want = collections.Counter(tuple(r) for r in A.failed_login_streaks(parts.drop("part"))
                               .collect())
    assert got == want and sum(want.values()) > 20


def test_exports_stay_sorted_over_many_part_files(spark, small_tables, workdir):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.files.maxPartitionBytes": "20k", "spark.sql.files.openCostInBytes": "1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        exports = {"financial": jobs.export_financial_csv, "history": jobs.export_history_csv,
                   "access": jobs.export_access_log_csv, "inventory": jobs.export_inventory_csv}
        keys = {"financial": lambda r: (r["date"], r["key"]), "history": lambda r: r["Data"],
                "access": lambda r: tuple(-ord(c) for c in r["Data/Hora"].split(".")[0]), "inventory": lambda r: (r["Descrição"], r["Código"])}
        for name, export in exports.items():
            rows = export(spark, small_tables, out_dir=f"{workdir}/{name}").collect()
            assert [keys[name](r) for r in rows] == sorted(keys[name](r) for r in rows)
            files = sorted(glob.glob(f"{workdir}/{name}/*/part-*.csv"))
            written = [r for file in files for r in csv.DictReader(open(file, encoding="utf-8", newline=""), delimiter=";")]
            assert len(files) > 1 and len(written) == len(rows)
            assert [keys[name](r) for r in written] == [keys[name](r) for r in rows]
    finally:
        for key in settings:
            spark.conf.unset(key)
