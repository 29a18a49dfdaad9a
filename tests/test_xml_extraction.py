"""Reading invoice XML: envelopes, encodings, rejects and field rules."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import D, listing_df, nfe_xml
from notaspark.plans import importer as I

KEY = "NFe35250100000000000191550010000000011000000011"


def parse_one(spark, content: bytes, path="file:/in/a.xml"):
    docs = listing_df(spark, [(path, 1, 0, content)])
    rows = I.loose_candidates(docs).collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize("envelope", ["nfeProc", "NFe", "wrapper"])
def test_envelopes_are_accepted(spark, envelope):
    row = parse_one(spark, nfe_xml(envelope=envelope).encode())
    assert row["reason"] is None
    assert row["note_key"] == KEY.replace("NFe", "")


def test_prefixed_tags_bom_and_latin1(spark):
    assert parse_one(spark, nfe_xml(prefix="nfe").encode())["reason"] is None
    bom = b"\xef\xbb\xbf" + nfe_xml().encode()
    assert parse_one(spark, bom)["reason"] is None
    latin = nfe_xml(encoding="ISO-8859-1", emit=("11.111.111/0001-11", None, "AÇOUGUE SÃO JOÃO"))
    row = parse_one(spark, latin.encode("latin-1"))
    assert row["reason"] is None
    assert row["entity_name"] == "AÇOUGUE SÃO JOÃO"


def test_latin1_bytes_declared_utf8_are_malformed(spark):
    text = nfe_xml(emit=("11.111.111/0001-11", None, "AÇOUGUE"))
    assert parse_one(spark, text.encode("latin-1"))["reason"] == "malformed"


def test_two_invoices_keep_the_first(spark):
    first = nfe_xml(envelope="NFe")
    second = nfe_xml(key="NFe99999999999999999999999999999999999999999999", envelope="NFe")
    inner1 = first.split("<NFe ", 1)[1].split(">", 1)[1].rsplit("</NFe>", 1)[0]
    inner2 = second.split("<NFe ", 1)[1].split(">", 1)[1].rsplit("</NFe>", 1)[0]
    doc = f'<?xml version="1.0"?><NFe xmlns="http://www.portalfiscal.inf.br/nfe">{inner1}{inner2}</NFe>'
    assert parse_one(spark, doc.encode())["note_key"] == KEY.replace("NFe", "")


@pytest.mark.parametrize("content,reason", [
    (nfe_xml(envelope="bare").encode(), "no_infNFe"),
    (nfe_xml(envelope="none").encode(), "no_infNFe"),
    (nfe_xml().encode()[:300], "malformed"),
    (b"", "malformed"),
    (b"RELATORIO DE REMESSA, nao e XML", "malformed"),
    (nfe_xml(include=("emit", "dest", "total")).encode(), "no_ide"),
    (nfe_xml(include=("ide", "emit", "total")).encode(), "no_emit_or_dest"),
    (nfe_xml(include=("ide", "dest", "total")).encode(), "no_emit_or_dest"),
])
def test_rejects(spark, content, reason):
    row = parse_one(spark, content)
    assert row["reason"] == reason
    assert row["note_key"] is None


def test_det_without_prod_is_skipped_and_no_det_is_valid(spark):
    dets = [dict(cProd="A", xProd="X", qCom="1", vUnCom="1", vProd="1"), None,
            dict(cProd="B", xProd="Y", qCom="2", vUnCom="1", vProd="2")]
    row = parse_one(spark, nfe_xml(dets=dets).encode())
    assert [(i["line_no"], i["product_code"]) for i in row["items"]] == [(1, "A"), (2, "B")]
    empty = parse_one(spark, nfe_xml(dets=[]).encode())
    assert empty["reason"] is None and empty["items"] == []


@pytest.mark.parametrize("q_com,quantity,reason", [
    (None, D("0.0000"), None),
    ("", None, "bad_number"),
    ("1,5", None, "bad_number"),
    ("nan", None, "bad_number"),
    ("inf", None, "bad_number"),
    (" 3.5 ", D("3.5000"), None),
    ("1e2", D("100.0000"), None),
    ("1.00005", D("1.0001"), None),
    ("123456789012", None, "bad_number"),
])
def test_quantity_rules(spark, q_com, quantity, reason):
    det = dict(cProd="P", xProd="D", vUnCom="1", vProd="1")
    if q_com is not None:
        det["qCom"] = q_com
    row = parse_one(spark, nfe_xml(dets=[det]).encode())
    assert row["reason"] == reason
    if reason is None:
        assert row["items"][0]["quantity"] == quantity


def test_missing_total_is_zero_and_bad_total_is_null(spark):
    assert parse_one(spark, nfe_xml(v_nf=None).encode())["total"] == D("0.00")
    row = parse_one(spark, nfe_xml(v_nf="12,50").encode())
    assert row["reason"] == "bad_number" and row["total"] is None


@pytest.mark.parametrize("tp_nf,note_type", [
    (None, "saida"), ("", "saida"), ("2", "saida"), ("1", "saida"),
    (" 0\n", "entrada"), ("0", "entrada"), ("00", "saida"),
])
def test_direction(spark, tp_nf, note_type):
    row = parse_one(spark, nfe_xml(tp_nf=tp_nf).encode())
    assert row["note_type"] == note_type
    assert row["entity_role"] == ("fornecedor" if note_type == "entrada" else "cliente")


def test_issue_dates(spark):
    row = parse_one(spark, nfe_xml(dh_emi="2025-01-31T23:00:00-03:00").encode())
    assert row["issued_at"] == dt.datetime(2025, 1, 31, 23, 0) and not row["date_imputed"]
    only_d = parse_one(spark, nfe_xml(dh_emi=None, d_emi="2024-05-06").encode())
    assert only_d["issued_raw"] == "2024-05-06"
    assert only_d["issued_at"] == dt.datetime(2024, 5, 6)
    empty_dh = parse_one(spark, nfe_xml(dh_emi="", d_emi="2024-05-06").encode())
    assert empty_dh["issued_at"] == dt.datetime(2024, 5, 6)
    bad_dh = parse_one(spark, nfe_xml(dh_emi="31/01/2025 10:00", d_emi="2024-05-06").encode())
    assert bad_dh["issued_raw"] == "31/01/2025 10:00"
    assert bad_dh["issued_at"] is None and bad_dh["date_imputed"]
    zulu = parse_one(spark, nfe_xml(dh_emi="2023-01-12T07:29:48Z").encode())
    assert zulu["issued_at"] == dt.datetime(2023, 1, 12, 7, 29, 48)
    none = parse_one(spark, nfe_xml(dh_emi=None).encode())
    assert none["issued_raw"] is None and none["date_imputed"]
    year_only = parse_one(spark, nfe_xml(dh_emi="2025").encode())
    assert year_only["date_imputed"]


def test_counterparty_and_key_rules(spark):
    row = parse_one(spark, nfe_xml(tp_nf="0", emit=("", "123.456.789-01", " Nome  "),
                                   key="NFeABCNFe").encode())
    assert row["tax_id"] == "123.456.789-01"
    assert row["entity_name"] == " Nome  "
    assert row["note_key"] == "ABC"
    out = parse_one(spark, nfe_xml(tp_nf="1", dest=(None, None, None)).encode())
    assert out["tax_id"] == "" and out["entity_name"] == ""
    nokey = parse_one(spark, nfe_xml(key=None).encode())
    assert nokey["raw_id"] is None and nokey["note_key"] == ""


def test_repeated_path_is_read_once_from_first_listing(spark):
    a = nfe_xml(v_nf="1.00").encode()
    b = nfe_xml(v_nf="2.00").encode()
    docs = listing_df(spark, [("file:/x.xml", 2, 0, b), ("file:/x.xml", 1, 5, a),
                              ("file:/y.txt", 1, 1, b"note")])
    rows = I.loose_candidates(docs).collect()
    assert len(rows) == 1 and rows[0]["total"] == D("1.00") and rows[0]["batch_id"] == 1


def test_a_large_batch_is_parsed_in_parts():
    import helpers
    import pyarrow as pa
    from notaspark.sources import nfe_xml
    # Made-up documents; the second is longer than one part may be.
    documents = [helpers.nfe_xml().encode() + b" " * extra for extra in (0, nfe_xml.PARSED_BYTES, 5)] + [None, b""]
    batch = pa.record_batch({"path": pa.array([str(i) for i in range(5)]), "content": pa.array(documents, pa.binary())})
    parts = list(nfe_xml._extract_batches(iter([batch]), ["path"]))
    assert [part.num_rows for part in parts] == [1, 1, 3]
    rows = pa.Table.from_batches(parts).to_pylist()
    assert [(r["path"], r["structure_error"]) for r in rows] == [
        ("0", None), ("1", None), ("2", None), ("3", "malformed"), ("4", "malformed")]
