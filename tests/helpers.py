"""Builders for small hand-made inputs shared by the tests."""

from __future__ import annotations

import os
import collections
import datetime as dt
import decimal
import io
import zipfile

from pyspark.sql import types as T

NS = "http://www.portalfiscal.inf.br/nfe"

ITEM = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.DecimalType(15, 4)),
    T.StructField("unit_price", T.DecimalType(21, 10)),
    T.StructField("total", T.DecimalType(15, 2)),
])

STORED = T.StructType([
    T.StructField("note_key", T.StringType()),
    T.StructField("issued_at", T.TimestampNTZType()),
    T.StructField("issued_raw", T.StringType()),
    T.StructField("date_imputed", T.BooleanType()),
    T.StructField("note_type", T.StringType()),
    T.StructField("entity_name", T.StringType()),
    T.StructField("tax_id", T.StringType()),
    T.StructField("total", T.DecimalType(15, 2)),
    T.StructField("items", T.ArrayType(ITEM)),
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_rank", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
])

LISTING = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_rank", T.IntegerType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

ADJUSTMENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("entered_at", T.TimestampNTZType()),
])

LOGINS = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("success", T.BooleanType()),
])


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def D(x) -> decimal.Decimal:
    return decimal.Decimal(str(x))


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def item(line_no, code, desc, qty, price, total):
    return (line_no, code, desc, D(qty), D(price), D(total))


def invoice(key, issued, note_type, name, tax_id, total, items, batch=1, rank=0, path=None,
            member=None, imputed=False, raw=None):
    return (key, ts(issued), raw if raw is not None else issued, imputed, note_type, name,
            tax_id, D(total), items, batch, rank, path or f"/in/{key}.xml", member)


def invoices_df(spark, rows):
    return spark.createDataFrame(rows, STORED)


def listing_df(spark, rows):
    """rows: (path, batch_id, source_rank, content bytes)."""
    full = [(p, b, r, dt.datetime(2025, 1, 1, 12, 0) + dt.timedelta(minutes=r), len(c or b""), c)
            for p, b, r, c in rows]
    return spark.createDataFrame(full, LISTING)


def nfe_xml(key="NFe35250100000000000191550010000000011000000011", dh_emi="2025-01-31T23:00:00-03:00",
            tp_nf="0", emit=("11.111.111/0001-11", None, "FORNECEDOR A"),
            dest=("47.318.560/0001-92", None, "NOSSA EMPRESA"), dets=None, v_nf="10.00",
            envelope="nfeProc", prefix="", d_emi=None, encoding="UTF-8", extra_ide="",
            include=("ide", "emit", "dest", "total")) -> str:
    """An NF-e document as text; every argument set to None leaves that element out.

    The companies, keys and amounts are made up for the tests.
    """
    p = f"{prefix}:" if prefix else ""
    xmlns = f'xmlns:{prefix}="{NS}"' if prefix else f'xmlns="{NS}"'

    def el(tag, text):
        return "" if text is None else f"<{p}{tag}>{text}</{p}{tag}>"

    def party(tag, data):
        cnpj, cpf, name = data
        return f"<{p}{tag}>{el('CNPJ', cnpj)}{el('CPF', cpf)}{el('xNome', name)}</{p}{tag}>"

    if dets is None:
        dets = [dict(cProd="P1", xProd="PRODUTO 1", qCom="2", vUnCom="5.00", vProd="10.00")]
    det_xml = ""
    for i, d in enumerate(dets, start=1):
        if d is None:
            det_xml += f'<{p}det nItem="{i}"><{p}imposto/></{p}det>'
            continue
        fields = "".join(el(k, v) for k, v in d.items())
        det_xml += f'<{p}det nItem="{i}"><{p}prod>{fields}</{p}prod></{p}det>'
    ide = f"<{p}ide>{el('dhEmi', dh_emi)}{el('dEmi', d_emi)}{el('tpNF', tp_nf)}{extra_ide}</{p}ide>"
    parts = {"ide": ide, "emit": party("emit", emit), "dest": party("dest", dest),
             "total": f"<{p}total><{p}ICMSTot>{el('vNF', v_nf)}</{p}ICMSTot></{p}total>"}
    body = "".join(parts[k] for k in ("ide", "emit", "dest") if k in include) + det_xml
    if "total" in include:
        body += parts["total"]
    id_attr = "" if key is None else f' Id="{key}"'
    inf = f"<{p}infNFe{id_attr}>{body}</{p}infNFe>"
    if envelope == "nfeProc":
        doc = f"<{p}nfeProc {xmlns}><{p}NFe>{inf}</{p}NFe></{p}nfeProc>"
    elif envelope == "NFe":
        doc = f"<{p}NFe {xmlns}>{inf}</{p}NFe>"
    elif envelope == "wrapper":
        doc = f"<lote><envio><{p}nfeProc {xmlns}><{p}NFe>{inf}</{p}NFe></{p}nfeProc></envio></lote>"
    elif envelope == "bare":
        doc = inf.replace(f"<{p}infNFe", f"<{p}infNFe {xmlns}", 1)
    elif envelope == "none":
        doc = f"<nfeProc><NFe>{inf}</NFe></nfeProc>"
    else:
        raise ValueError(envelope)
    return f'<?xml version="1.0" encoding="{encoding}"?>\n{doc}'


def zip_bytes(members: dict[str, bytes | None]) -> bytes:
    """A ZIP archive; a name ending in '/' with value None is a folder entry."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            if data is None:
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


def rows_of(df, *cols):
    """Rows as a multiset of tuples, for order-insensitive comparison."""
    sel = df.select(*cols) if cols else df
    return collections.Counter(tuple(r) for r in sel.collect())
