"""Archives, first-wins import decisions, and the retry-safe ledger store."""

from __future__ import annotations

import pytest

import collections
import os
from pathlib import Path

from pyspark.sql import functions as F

from helpers import ADJUSTMENTS, D, invoice, invoices_df, item, listing_df, nfe_xml, ts, zip_bytes
from notaspark.plans import importer as I
from notaspark.sources import archives as Z
from notaspark.sources import files as S

K1 = "NFe11111111111111111111111111111111111111111111"
K2 = "NFe22222222222222222222222222222222222222222222"
K3 = "NFe33333333333333333333333333333333333333333333"


def test_archive_members_at_any_depth(spark):
    good = nfe_xml(key=K1).encode()
    archive = zip_bytes({"a/": None, "a/b/x.XML": good, "top.xml": nfe_xml(key=K2).encode(),
                         "readme.txt": b"notes", "inner.zip": zip_bytes({"y.xml": good})})
    docs = listing_df(spark, [("file:/z/lote.ZIP", 1, 0, archive),
                              ("file:/z/broken.zip", 1, 1, archive[: len(archive) // 2]),
                              ("file:/z/other.rar", 1, 2, archive)])
    members = Z.scan_archives(docs).collect()
    assert sorted(r["member"] for r in members) == ["a/b/x.XML", "top.xml"]
    assert all(r["size"] == len(r["content"]) for r in members)
    outcomes = I.import_outcomes(I.archive_candidates(docs), spark.createDataFrame(
        [], "note_key string"))
    rows = {(r["path"], r["member"]): (r["status"], r["reason"]) for r in outcomes.collect()}
    assert rows[("file:/z/broken.zip", None)] == ("error", "bad_archive")
    assert rows[("file:/z/lote.ZIP", "a/b/x.XML")] == ("inserted", None)
    assert len(rows) == 3


def test_a_damaged_member_leaves_the_others_of_its_archive(spark):
    good, other = nfe_xml(key=K1).encode(), nfe_xml(key=K2).encode()
    archive = bytearray(zip_bytes({"bad.xml": good, "good.xml": other}))
    archive[60:80] = bytes(20)      # deliberately corrupted text of the first member
    docs = listing_df(spark, [("file:/z/a.zip", 1, 0, bytes(archive))])
    assert [(r["member"], bytes(r["content"])) for r in Z.scan_archives(docs).collect()] == [("good.xml", other)]
    found = {r["member"]: r["reason"] for r in I.archive_candidates(docs).collect()}
    assert found == {"bad.xml": "bad_archive", "good.xml": None}


def test_first_wins_within_and_across_the_store(spark):
    stored = invoices_df(spark, [invoice(K3.replace("NFe", ""), "2024-01-01T10:00:00", "entrada",
                                         "A", "1", "5.00", [], batch=1)])
    docs = listing_df(spark, [
        ("file:/r/b.xml", 2, 1, nfe_xml(key=K1, v_nf="2.00").encode()),
        ("file:/r/a.xml", 2, 1, nfe_xml(key=K1, v_nf="1.00").encode()),  # same rank, path wins
        ("file:/r/c.xml", 2, 0, nfe_xml(key=K3).encode()),                # stored key
        ("file:/r/d.xml", 2, 2, nfe_xml(key=None).encode()),              # keyless
        ("file:/r/e.xml", 2, 3, nfe_xml(key=None).encode()),              # keyless again
        ("file:/r/f.xml", 2, 4, b"<broken"),
    ])
    out = {r["path"]: r for r in I.import_outcomes(I.loose_candidates(docs),
                                                   stored.select("note_key")).collect()}
    assert out["file:/r/a.xml"]["status"] == "inserted"
    assert out["file:/r/b.xml"]["status"] == "duplicated"
    assert out["file:/r/c.xml"]["status"] == "duplicated"
    assert out["file:/r/d.xml"]["status"] == "inserted" and out["file:/r/d.xml"]["note_key"] == ""
    assert out["file:/r/e.xml"]["status"] == "duplicated"
    assert (out["file:/r/f.xml"]["status"], out["file:/r/f.xml"]["reason"]) == ("error",
                                                                                 "malformed")
    conflicts = {r["path"]: r for r in I.duplicate_key_conflicts(
        I.import_outcomes(I.loose_candidates(docs), stored.select("note_key")), stored).collect()}
    assert conflicts["file:/r/b.xml"]["kept_path"] == "file:/r/a.xml"
    assert not conflicts["file:/r/b.xml"]["same_total"]
    assert conflicts["file:/r/b.xml"]["same_items"]
    assert conflicts["file:/r/c.xml"]["kept_path"] == f"/in/{K3.replace('NFe', '')}.xml"


def test_files_of_one_block_are_parsed_by_several_tasks(spark):
    listing = [(f"file:/r/{i}.xml", 1, i, nfe_xml(key=f"NFe{i:044}").encode()) for i in range(60)]
    zips = [(f"file:/r/{i}.zip", 1, i, zip_bytes({"a.xml": content})) for _, _, i, content in listing]
    for rows, candidates in ((listing, I.loose_candidates), (zips, I.archive_candidates)):
        parsed = candidates(listing_df(spark, rows).coalesce(1))
        assert parsed.select("path", F.spark_partition_id().alias("task")).distinct().count() == 60
        assert parsed.select(F.spark_partition_id()).distinct().count() > 1


def test_conflicts_compare_short_digests_of_the_lines(spark):
    stored = invoices_df(spark, [invoice(K3.replace("NFe", ""), "2024-01-01T10:00:00", "entrada",
                                         "A", "1", "5.00", [], batch=1)])
    docs = listing_df(spark, [("file:/r/a.xml", 2, 0, nfe_xml(key=K1).encode()),
                              ("file:/r/b.xml", 2, 1, nfe_xml(key=K1).encode()),
                              ("file:/r/c.xml", 2, 2, nfe_xml(key=K3).encode())])
    candidates = I.with_lines_digest(I.loose_candidates(docs))
    assert "items" not in candidates.columns
    conflicts = I.duplicate_key_conflicts(I.import_outcomes(candidates, stored.select("note_key")), stored)
    assert {r["path"]: r["same_items"] for r in conflicts.collect()}["file:/r/b.xml"]


def test_outcomes_ignore_partitioning(spark):
    docs = listing_df(spark, [(f"file:/p/{i:03d}.xml", 1 + i % 3, i % 5,
                               nfe_xml(key=f"NFe{i % 7:044d}").encode()) for i in range(60)])
    cands = I.loose_candidates(docs)
    empty = spark.createDataFrame([], "note_key string")
    a = collections.Counter(tuple(r) for r in I.outcome_rows(I.import_outcomes(cands, empty))
                            .collect())
    b = collections.Counter(tuple(r) for r in I.outcome_rows(
        I.import_outcomes(cands.repartition(7, "path"), empty)).collect())
    assert a == b
    inserted = [r for r in a.elements() if r[4] == "inserted"]
    assert len(inserted) == 7


def test_scan_files_routes_by_extension(spark):
    docs = listing_df(spark, [("file:/a.XML", 1, 0, b"x"), ("file:/b.txt", 1, 1, b"y"),
                              ("file:/a.XML", 2, 0, b"z")])
    zips = listing_df(spark, [("file:/c.Zip", 1, 2, b"zz")])
    rows = {r["path"]: (r["kind"], r["batch_id"], bytes(r["content"]))
            for r in S.scan_files(docs, zips).collect()}
    assert rows == {"file:/a.XML": ("xml", 1, b"x"), "file:/c.Zip": ("zip", 1, b"zz")}
    below = S.scan_directory(docs, zips, "file:/").collect()
    assert [r["path"] for r in below] == ["file:/a.XML"]


def test_ledger_store_commits_once_per_run_and_survives_a_retry(spark, workdir):
    base = invoices_df(spark, [invoice("0", "2024-01-01T10:00:00", "entrada", "A", "1", "5.00",
                                       [item(1, "P1", "PRODUTO 1", "1", "5", "5")], batch=1)])
    docs = listing_df(spark, [
        ("file:/r2/a.xml", 2, 0, nfe_xml(key=K1).encode()),
        ("file:/r3/a.xml", 3, 0, nfe_xml(key=K1).encode()),
        ("file:/r3/b.xml", 3, 1, nfe_xml(key=K2, tp_nf="1").encode()),
    ])
    store = I.LedgerStore(spark, f"{workdir}/ledger", base)
    # A run that died before its commit marker leaves an attempt nobody reads.
    store.log.write("outcomes", 2, store.log.new_attempt(),
                    spark.createDataFrame([(2, "x", None, "k", "inserted", None)],
                                          "batch_id long, path string, member string, "
                                          "note_key string, status string, reason string"))
    assert store.import_runs(docs) == [2, 3]
    assert store.import_runs(docs) == []
    outcomes = {(r["batch_id"], r["path"]): r["status"] for r in store.outcomes().collect()}
    assert outcomes == {(2, "file:/r2/a.xml"): "inserted", (3, "file:/r3/a.xml"): "duplicated",
                        (3, "file:/r3/b.xml"): "inserted"}
    keys = sorted(r["note_key"] for r in store.invoices().collect())
    assert keys == sorted(["0", K1[3:], K2[3:]])
    stock = {r["product_code"]: r["stock_quantity"] for r in store.stock().collect()}
    assert stock == {"P1": D("1") + D("2") - D("2")}


def test_listing_files_from_storage_round_trip(spark, workdir):
    os.makedirs(f"{workdir}/in/sub", exist_ok=True)
    with open(f"{workdir}/in/a.xml", "wb") as fh:
        fh.write(nfe_xml(key=K1).encode())
    with open(f"{workdir}/in/sub/B.XML", "wb") as fh:
        fh.write(nfe_xml(key=K2).encode())
    with open(f"{workdir}/in/sub/notes.txt", "wb") as fh:
        fh.write(b"not an invoice")
    with open(f"{workdir}/in/lote.zip", "wb") as fh:
        fh.write(zip_bytes({"x/c.xml": nfe_xml(key=K3).encode()}))
    listing = S.list_files(spark, [f"{workdir}/in"], batch_id=7, recursive=True)
    assert listing.count() == 4
    assert {r["batch_id"] for r in listing.collect()} == {7}
    docs = listing.where(~Z.is_zip_path(listing["path"]))
    zips = listing.where(Z.is_zip_path(listing["path"]))
    out = I.import_outcomes(I.all_candidates(docs, zips), spark.createDataFrame(
        [], "note_key string")).collect()
    assert sorted((r["note_key"], r["status"]) for r in out) == sorted(
        [(K1[3:], "inserted"), (K2[3:], "inserted"), (K3[3:], "inserted")])
    only_xml = S.list_files(spark, [f"{workdir}/in"], batch_id=8, recursive=True,
                            glob="*.[xX][mM][lL]")
    assert sorted(os.path.basename(r["path"]) for r in only_xml.collect()) == ["B.XML", "a.xml"]


def test_watched_folder_import_commits_each_arrival_once(spark, workdir):
    from notaspark.streaming import import_stream as IS
    os.makedirs(f"{workdir}/drop/a", exist_ok=True)
    with open(f"{workdir}/drop/a/one.xml", "wb") as fh:
        fh.write(nfe_xml(key=K1).encode())
    with open(f"{workdir}/drop/lote.ZIP", "wb") as fh:
        fh.write(zip_bytes({"n/two.xml": nfe_xml(key=K2).encode(),
                            "n/again.xml": nfe_xml(key=K1).encode()}))
    store = I.LedgerStore(spark, f"{workdir}/ledger",
                          invoices_df(spark, []))
    IS.start_folder_import(store, spark, f"{workdir}/drop", f"{workdir}/ck").awaitTermination()
    with open(f"{workdir}/drop/a/three.xml", "wb") as fh:
        fh.write(nfe_xml(key=K3).encode())
    IS.start_folder_import(store, spark, f"{workdir}/drop", f"{workdir}/ck").awaitTermination()
    out = sorted((os.path.basename(r["path"]), r["member"], r["status"])
                 for r in store.outcomes().collect())
    assert out == [("lote.ZIP", "n/again.xml", "duplicated"), ("lote.ZIP", "n/two.xml", "inserted"),
                   ("one.xml", None, "inserted"), ("three.xml", None, "inserted")]
    assert sorted(r["note_key"] for r in store.invoices().collect()) == [K1[3:], K2[3:], K3[3:]]


def test_period_filter_prunes_store_months(spark, workdir):
    from notaspark.operators import reports as R
    docs = listing_df(spark, [
        ("file:/m/a.xml", 2, 0, nfe_xml(key=K1, dh_emi="2024-01-15T10:00:00-03:00").encode()),
        ("file:/m/b.xml", 2, 1, nfe_xml(key=K2, dh_emi="2024-03-15T10:00:00-03:00").encode()),
    ])
    store = I.LedgerStore(spark, f"{workdir}/ledger", invoices_df(spark, []))
    store.import_runs(docs)
    march = R.filter_period(store.invoices(), "2024-03-01", "2024-03-31")
    assert [r["note_key"] for r in march.collect()] == [K2[3:]]
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "issue_month" in plan and "PartitionFilters" in plan


def test_every_document_gets_exactly_one_outcome(spark):
    archive = zip_bytes({"a.xml": nfe_xml(key=K1).encode(), "b.XML": b"<nope",
                         "c.txt": b"x", "d/": None})
    docs = listing_df(spark, [("file:/o/1.xml", 1, 0, nfe_xml(key=K1).encode()),
                              ("file:/o/1.xml", 2, 0, nfe_xml(key=K2).encode()),
                              ("file:/o/2.xml", 1, 1, b""),
                              ("file:/o/3.pdf", 1, 2, b"%PDF")])
    zips = listing_df(spark, [("file:/o/z.zip", 1, 3, archive),
                              ("file:/o/bad.zip", 1, 4, b"PK\x03\x04cut")])
    out = I.import_outcomes(I.all_candidates(docs, zips),
                            spark.createDataFrame([], "note_key string"))
    summary = I.import_summary(out).first()
    assert (summary["inserted"], summary["duplicated"], summary["errors"]) == (1, 1, 3)
    assert summary["processed"] == 5 == out.count()


def test_late_run_keeps_its_stock_and_storage_errors_show(spark, workdir):
    from notaspark.plans.commits import CommitLog

    log = CommitLog(spark, f"{workdir}/log")
    rows = spark.range(1)
    for source in ("run/5", "run/4"):
        commit = log.next_commit(source)
        log.write("stock", commit, "a", rows.selectExpr(f"'{source}' AS source"))
        log.mark(commit, "a", source)
    assert log.next_commit("run/5") is None and log.next_commit("other/0") == 3
    assert log.read("stock", [max(log.committed())]).first()["source"] == "run/4"
    os.makedirs(f"{workdir}/damaged/_commits")
    with open(f"{workdir}/damaged/_commits/part-0.parquet", "w") as file:
        file.write("not a table")
    broken = CommitLog(spark, f"{workdir}/damaged")
    with pytest.raises(Exception):
        broken.committed()


def test_import_jobs_store_once(spark, workdir):
    from notaspark import jobs
    folder = f"{workdir}/tables"
    invoices_df(spark, []).write.parquet(f"{folder}/stored_invoices.parquet")
    listing_df(spark, [("file:/in/a.xml", 2, 0, nfe_xml(key=K1).encode()),
                       ("file:/in/a.xml", 3, 0, nfe_xml(key=K1).encode()),
                       ("file:/other/b.xml", 3, 1, nfe_xml(key=K2, dh_emi="?").encode()),
                       ("file:/in/c.xml", 3, 2, b"")]).write.parquet(f"{folder}/nfe_documents.parquet")
    listing_df(spark, [("file:/in/d.zip", 4, 0, zip_bytes({"e.xml": nfe_xml(key=K3, dh_emi="?").encode()}))]
               ).write.parquet(f"{folder}/nfe_archives.parquet")
    ledger = f"{workdir}/store"
    store = jobs.ledger_store(spark, folder, ledger)

    below = jobs.import_directory(spark, folder, "file:/in/", ledger).collect()
    assert sorted((r["path"], r["status"], r["reason"]) for r in below) == [
        ("file:/in/a.xml", "inserted", None), ("file:/in/c.xml", "error", "malformed")]
    assert [r["status"] for r in jobs.import_archives(spark, folder, ledger).collect()] == ["inserted"]
    for _ in range(2):      # the second import changes nothing
        out = jobs.import_batch(spark, folder, ledger).collect()
        assert sorted((r["path"], r["member"], r["status"]) for r in out) == [
            ("file:/in/a.xml", None, "inserted"), ("file:/in/c.xml", None, "error"),
            ("file:/in/d.zip", "e.xml", "inserted"), ("file:/other/b.xml", None, "inserted")]
        stored = {r["note_key"]: r for r in store.invoices().collect()}
        assert set(stored) == {K1[3:], K2[3:], K3[3:]} and len(store.committed()) == 6      # runs 2 and 3, 4, then all three
        assert store.stock().first()["stock_quantity"] == D("6")
    assert all(r["issued_at"] is not None for r in stored.values())
    assert len(jobs.load_invoices(spark, folder, ledger).collect()) == 2


def test_an_import_of_nothing_but_rejects_stores_no_invoice(spark, workdir):
    store = I.LedgerStore(spark, f"{workdir}/ledger", invoices_df(spark, []))
    assert store.outcomes().count() == 0
    assert store.import_runs(listing_df(spark, [("file:/x.xml", 1, 0, b"")])) == [1]
    assert store.import_runs(listing_df(spark, [("file:/y.xml", 2, 0, nfe_xml(key=K1).encode())])) == [2]
    assert sorted(r["status"] for r in store.outcomes().collect()) == ["error", "inserted"]
    assert store.invoices().count() == 1


def test_registrations_added_later_are_stored_too(spark, workdir):
    from notaspark import jobs
    invoices_df(spark, [invoice("0", "2024-01-01T10:00:00", "entrada", "A", "1", "5.00",
                                [item(1, "P1", "PRODUTO 1", "1", "5", "5")], batch=1)]
                ).write.parquet(f"{workdir}/stored_invoices.parquet")
    when = ts("2024-02-01T08:00:00")
    days = [[(1, 2, "P1", "name", "2", when), (2, 2, "P2", "new", "x", when)], [(3, 3, "P3", "newer", "4", when)], []]
    seen = []
    for rows in days:
        spark.createDataFrame(rows, ADJUSTMENTS).write.mode("append").parquet(f"{workdir}/stock_adjustments.parquet")
        got = jobs.apply_stock_adjustments(spark, workdir, f"{workdir}/ledger")
        seen.append(sorted((r.seq, r.status) for r in got.collect()))
    first = [(1, "accepted"), (2, "rejected")]
    assert seen == [first, [*first, (3, "accepted")], [*first, (3, "accepted")]]
    store = jobs.ledger_store(spark, workdir, f"{workdir}/ledger")
    assert {r["product_code"]: r["stock_quantity"] for r in store.stock().collect()} == {"P1": D(3), "P3": D(4)}
    assert len(store.committed()) == 2


def test_registrations_are_stored_once(spark, workdir):
    base = invoices_df(spark, [invoice("0", "2024-01-01T10:00:00", "entrada", "A", "1", "5.00",
                                       [item(1, "P1", "PRODUTO 1", "1", "5", "5")], batch=1)])
    when = ts("2024-02-01T08:00:00")
    typed = spark.createDataFrame([(1, 2, " P1 ", "other name", "2", when), (2, 2, "P2", "new", "1e1", when),
                                   (3, 2, "P2", "later name", None, when), (4, 2, "P3", "x", "dez", when)],
                                  ADJUSTMENTS)
    store = I.LedgerStore(spark, f"{workdir}/ledger", base)
    assert store.register_products(typed, "day 1") and not store.register_products(typed, "day 1")
    assert {r["product_code"]: r["stock_quantity"] for r in store.stock().collect()} == {"P1": D(3), "P2": D(10)}
    assert [tuple(r) for r in store.log.read("products").select("product_code", "description").collect()] == [
        ("P2", "new")]
    assert {r["seq"]: r["reason"] for r in store.registrations().collect()} == {
        1: None, 2: None, 3: None, 4: "bad_quantity"}


def tables_of_two_runs(spark, folder):
    """A stored purchase, three runs of files and some registrations, all made up for the test."""
    invoices_df(spark, [invoice("0", "2024-01-01T10:00:00", "entrada", "A", "1", "5.00",
                                [item(1, "P1", "OLD", "10", "5", "5")], batch=1)]).write.parquet(f"{folder}/stored_invoices.parquet")
    listing_df(spark, [("file:/a.xml", 2, 0, nfe_xml(key=K1).encode()), ("file:/b.txt", 2, 9, b"x"),
                       ("file:/c.xml", 3, 1, nfe_xml(key=K2, dh_emi="?", tp_nf="1").encode()),
                       ("file:/d.xml", 3, 2, b"")]).write.parquet(f"{folder}/nfe_documents.parquet")
    listing_df(spark, [("file:/e.zip", 2, 30, zip_bytes({"f.xml": nfe_xml(key=K3, dh_emi="?").encode()})),
                       ("file:/g.zip", 4, 7, zip_bytes({"h.xml": nfe_xml(key=K1[:-1] + "9", dh_emi="?").encode()})),
                       ]).write.parquet(f"{folder}/nfe_archives.parquet")
    when = ts("2024-02-01T08:00:00")
    spark.createDataFrame([(1, 2, "P1", "name", "-3", when), (2, 2, "P9", "new", ".5", when), (3, 2, "P8", "zero", "0", when),
                           (4, 2, "P7", "bad", ".", when)], ADJUSTMENTS).write.parquet(f"{folder}/stock_adjustments.parquet")


def test_undated_invoices_take_the_time_of_their_run(spark, workdir):
    from notaspark import jobs
    tables_of_two_runs(spark, workdir)
    for _ in range(2):
        rows = jobs.update_ledger(spark, workdir, f"{workdir}/ledger").collect()
        times = {(r.path, r.member): r.issued_at.strftime("%H:%M") for r in rows if r.date_imputed}
        # Archives only give the time of a run that lists no loose file.
        assert times == {("file:/c.xml", None): "12:02", ("file:/e.zip", "f.xml"): "12:09", ("file:/g.zip", "h.xml"): "12:07"}
        assert len(rows) == 5


def test_each_run_is_a_commit_and_a_failure_keeps_earlier_ones(spark, workdir, monkeypatch):
    from notaspark import jobs
    tables_of_two_runs(spark, workdir)
    store, finish = jobs.ledger_store(spark, workdir, f"{workdir}/ledger"), I.LedgerStore._finish

    def fail_on_run_3(self, commit, attempt, moves, *sources, prior=None):
        if "run/3" in sources:
            raise OSError("storage is gone")
        return finish(self, commit, attempt, moves, *sources, prior=prior)

    monkeypatch.setattr(I.LedgerStore, "_finish", fail_on_run_3)
    with pytest.raises(OSError):
        jobs.import_batch(spark, workdir, f"{workdir}/ledger")
    assert len(store.committed()) == 1 and {r.batch_id for r in store.outcomes().collect()} == {2}
    monkeypatch.setattr(I.LedgerStore, "_finish", finish)
    assert jobs.import_batch(spark, workdir, f"{workdir}/ledger").count() == 5 and len(store.committed()) == 3


def test_imports_and_registrations_are_stored_together_or_not_at_all(spark, workdir, monkeypatch):
    from notaspark import jobs
    tables_of_two_runs(spark, workdir)
    store = jobs.ledger_store(spark, workdir, f"{workdir}/ledger")
    put = I.LedgerStore._put_registrations

    def fail(*args):
        raise OSError("storage is gone")

    monkeypatch.setattr(I.LedgerStore, "_put_registrations", fail)
    with pytest.raises(OSError):
        jobs.reconcile_stock_after_import(spark, workdir, f"{workdir}/ledger")
    assert store.committed() == [] and store.imported() is None and store.outcomes().count() == 0
    monkeypatch.setattr(I.LedgerStore, "_put_registrations", put)
    for _ in range(2):
        got = jobs.reconcile_stock_after_import(spark, workdir, f"{workdir}/ledger").collect()
        assert {tuple(r) for r in got} == {("P1", "OLD", D(10), D(6), D(2), D(-3), D(11)), ("P9", "new", 0, 0, 0, D("0.5"), D("0.5"))}
        assert {(r.product_code, r.stock_quantity) for r in store.stock().collect()} == {(r.product_code, r.closing) for r in got}
        assert len(store.committed()) == 1
    assert {r.seq: r.reason for r in store.registrations().collect()} == {1: None, 2: None, 3: None, 4: "bad_quantity"}


@pytest.mark.parametrize("name", ["import_batch", "import_directory", "load_invoices", "update_ledger"])
def test_more_runs_need_no_more_writes(spark, workdir, monkeypatch, name):
    from pyspark.sql import DataFrameWriter
    from notaspark import jobs
    invoices_df(spark, []).write.parquet(f"{workdir}/stored_invoices.parquet")
    # Twelve runs of one invoice each, all made up for the test.
    listing_df(spark, [(f"file:/in/{i}.xml", i, 0, nfe_xml(key=f"{K1[:-2]}{i}").encode()) for i in range(10, 22)]
               ).write.parquet(f"{workdir}/nfe_documents.parquet")
    listing_df(spark, []).write.parquet(f"{workdir}/nfe_archives.parquet")
    written, write = [], DataFrameWriter.parquet

    def counted(self, path, *args, **kwargs):
        written.append(path)
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    rows = getattr(jobs, name)(spark, workdir, *["file:/in/"] * (name == "import_directory"), ledger_dir=f"{workdir}/ledger")
    assert rows.count() == 12
    store = jobs.ledger_store(spark, workdir, f"{workdir}/ledger")
    assert len(store.committed()) == 12 and store.stock().first()["stock_quantity"] == D(24)
    assert len([path for path in written if path.startswith(f"{workdir}/ledger/")]) == 4 * I.IMPORT_STEPS


def test_a_long_backlog_shares_run_folders(spark, workdir):
    # Forty runs of one invoice each, all made up for the test.
    docs = listing_df(spark, [(f"file:/in/{i}.xml", i, 0, nfe_xml(key=f"{K1[:-2]}{i}").encode()) for i in range(10, 50)])
    store = I.LedgerStore(spark, f"{workdir}/ledger", invoices_df(spark, []))
    store.import_runs(docs)
    folders = {str(p.parent) for p in Path(f"{workdir}/ledger/invoices").rglob("*.parquet")}
    assert len(folders) == I.IMPORT_STEPS * I.RUN_FOLDERS and len(store.committed()) == 40
    assert sorted(r["batch_id"] for r in store.imported().collect()) == list(range(10, 50))
    store.import_commit("later", listing_df(spark, [("file:/in/50.xml", 50, 0, nfe_xml(key=K2).encode())]), None)
    assert [p.name for p in Path(f"{workdir}/ledger/invoices/commit=41").glob("*/*") if p.is_dir()] == ["run=50"]
