"""Reading NF-e invoice XML into typed, nested invoice rows.

Two steps:

1. :func:`raw_invoice_fields` decodes each document in an Arrow-batched Python
   task with the standard-library XML parser. It only locates the invoice
   element and copies the leaf texts the ledger reads, verbatim, as strings;
   structural problems become a reject reason.
2. :func:`typed_invoices` turns those strings into keys, dates, directions,
   counterparties and exact decimals with built-in Spark expressions, and adds
   the ``bad_number`` reject.

The XML parser honours the document's declared encoding and a byte-order mark,
resolves namespaces whatever prefix a file uses, and treats truncated or
ill-formed bytes as ``malformed``.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from notaspark.functions import columns as C

NFE_NAMESPACE = "http://www.portalfiscal.inf.br/nfe"

# Reject reasons, in the order they are checked.
BAD_ARCHIVE = "bad_archive"
MALFORMED = "malformed"
NO_INFNFE = "no_infNFe"
NO_IDE = "no_ide"
NO_EMIT_OR_DEST = "no_emit_or_dest"
BAD_NUMBER = "bad_number"

RAW_LOT = T.StructType([
    T.StructField("n_lote", T.StringType()),
    T.StructField("d_fab", T.StringType()),
    T.StructField("q_lote", T.StringType()),
])

RAW_ITEM = T.StructType([
    T.StructField("c_prod", T.StringType()),
    T.StructField("x_prod", T.StringType()),
    T.StructField("q_com", T.StringType()),
    T.StructField("v_un_com", T.StringType()),
    T.StructField("v_prod", T.StringType()),
    T.StructField("cfop", T.StringType()),
    T.StructField("v_icms", T.ArrayType(T.StringType())),
    T.StructField("lots", T.ArrayType(RAW_LOT)),
])

RAW_FIELDS = [
    T.StructField("structure_error", T.StringType()),
    T.StructField("raw_id", T.StringType()),
    T.StructField("dh_emi", T.StringType()),
    T.StructField("d_emi", T.StringType()),
    T.StructField("tp_nf", T.StringType()),
    T.StructField("emit_cnpj", T.StringType()),
    T.StructField("emit_cpf", T.StringType()),
    T.StructField("emit_name", T.StringType()),
    T.StructField("dest_cnpj", T.StringType()),
    T.StructField("dest_cpf", T.StringType()),
    T.StructField("dest_name", T.StringType()),
    T.StructField("v_nf", T.StringType()),
    T.StructField("raw_items", T.ArrayType(RAW_ITEM)),
]

_ARROW_ITEM = to_arrow_type(RAW_ITEM)

ITEM_TYPE = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.DecimalType(15, 4)),
    T.StructField("unit_price", T.DecimalType(21, 10)),
    T.StructField("total", T.DecimalType(15, 2)),
])

_Q = "{%s}" % NFE_NAMESPACE


def _text(parent, tag):
    """Text of a namespaced child: None when absent, "" when empty."""
    if parent is None:
        return None
    el = parent.find(_Q + tag)
    if el is None:
        return None
    return el.text or ""


def _child_text(parent, path):
    node = parent
    for tag in path[:-1]:
        node = node.find(_Q + tag) if node is not None else None
    return _text(node, path[-1])


def extract_fields(content):
    """Leaf texts of the first NF-e invoice in one document, or a reject reason.

    Returns a dict with the keys of ``RAW_FIELDS``. The invoice is the first
    ``infNFe`` in the NF-e namespace strictly below the root element.
    """
    row = {f.name: None for f in RAW_FIELDS}
    if not content:
        row["structure_error"] = MALFORMED
        return row
    try:
        root = ET.fromstring(content)
    except (ET.ParseError, ValueError, LookupError, UnicodeError):
        row["structure_error"] = MALFORMED
        return row
    inf = None
    for el in root.iter(_Q + "infNFe"):
        if el is not root:
            inf = el
            break
    if inf is None:
        row["structure_error"] = NO_INFNFE
        return row
    ide = inf.find(_Q + "ide")
    if ide is None:
        row["structure_error"] = NO_IDE
        return row
    emit, dest = inf.find(_Q + "emit"), inf.find(_Q + "dest")
    if emit is None or dest is None:
        row["structure_error"] = NO_EMIT_OR_DEST
        return row
    row.update(
        raw_id=inf.get("Id"),
        dh_emi=_text(ide, "dhEmi"), d_emi=_text(ide, "dEmi"), tp_nf=_text(ide, "tpNF"),
        emit_cnpj=_text(emit, "CNPJ"), emit_cpf=_text(emit, "CPF"), emit_name=_text(emit, "xNome"),
        dest_cnpj=_text(dest, "CNPJ"), dest_cpf=_text(dest, "CPF"), dest_name=_text(dest, "xNome"),
        v_nf=_child_text(inf, ["total", "ICMSTot", "vNF"]),
    )
    items = []
    for det in inf.findall(_Q + "det"):
        prod = det.find(_Q + "prod")
        if prod is None:
            continue
        items.append({
            "c_prod": _text(prod, "cProd"), "x_prod": _text(prod, "xProd"),
            "q_com": _text(prod, "qCom"), "v_un_com": _text(prod, "vUnCom"),
            "v_prod": _text(prod, "vProd"), "cfop": _text(prod, "CFOP"),
            # The group below ICMS is named after the kind of taxation.
            "v_icms": [tax.text or "" for tax in det.iterfind(f"{_Q}imposto/{_Q}ICMS//{_Q}vICMS")],
            "lots": [{"n_lote": _text(lot, "nLote"), "d_fab": _text(lot, "dFab"), "q_lote": _text(lot, "qLote")}
                     for lot in prod.iterfind(_Q + "rastro")],
        })
    row["raw_items"] = items
    return row


# Document bytes parsed before their rows are handed on; bounds what Python holds at
# once, however many documents a batch has. One larger document is parsed alone.
PARSED_BYTES = 1 << 20


def _slices(batch):
    """Consecutive parts of a batch, each of about ``PARSED_BYTES`` of documents at most."""
    start = held = 0
    for i, size in enumerate(pc.binary_length(batch.column("content"))):
        held += size.as_py() or 0
        if held > PARSED_BYTES and i > start:
            yield batch.slice(start, i - start)
            start, held = i, size.as_py() or 0
    yield batch.slice(start)


def _extract_batches(batches, passthrough):
    names = [f.name for f in RAW_FIELDS]
    for batch in (part for whole in batches for part in _slices(whole)):
        rows = [extract_fields(c.as_py()) for c in batch.column("content")]
        arrays = [batch.column(p) for p in passthrough]
        for name in names:
            values = [r[name] for r in rows]
            if name == "raw_items":
                arrays.append(pa.array(values, type=pa.list_(_ARROW_ITEM)))
            else:
                arrays.append(pa.array(values, type=pa.string()))
        yield pa.RecordBatch.from_arrays(arrays, names=list(passthrough) + names)


def raw_invoice_fields(documents: DataFrame) -> DataFrame:
    """Parse each document's ``content``; keep its other columns, add the raw fields.

    A narrow, per-partition map (no shuffle); the bytes are dropped here, so
    later shuffles move only the few hundred bytes of extracted text.
    """
    passthrough = [c for c in documents.columns if c != "content"]
    schema = T.StructType([f for f in documents.schema.fields if f.name != "content"]
                          + RAW_FIELDS)
    return documents.mapInArrow(lambda it: _extract_batches(it, passthrough), schema)


def _typed_item(x, i):
    return F.struct(
        (i + 1).cast("int").alias("line_no"),
        F.coalesce(x["c_prod"], F.lit("")).alias("product_code"),
        F.coalesce(x["x_prod"], F.lit("")).alias("description"),
        C.amount_or_zero(x["q_com"], C.QUANTITY).alias("quantity"),
        C.amount_or_zero(x["v_un_com"], C.UNIT_PRICE).alias("unit_price"),
        C.amount_or_zero(x["v_prod"], C.MONEY).alias("total"),
    )


def _item_tax(x):
    """Operation code, value and ICMS tax of a line; a tax that is no number counts as 0."""
    zero = F.lit(0).cast(C.MONEY_SUM)
    return F.struct(
        C.strip_ws(F.coalesce(x["cfop"], F.lit(""))).alias("cfop"),
        C.amount_or_zero(x["v_prod"], C.MONEY).alias("value"),
        F.aggregate(x["v_icms"], zero, lambda acc, t: (acc + F.coalesce(
            C.parse_decimal(t, C.MONEY), F.lit(0).cast(C.MONEY))).cast(C.MONEY_SUM)).alias("icms"))


def _item_lots(x, i):
    """Lots of a line; one without a valid quantity of its own has that of the line."""
    quantity = C.amount_or_zero(x["q_com"], C.QUANTITY)
    return F.transform(x["lots"], lambda lot, j: F.struct(
        (i + 1).cast("int").alias("line_no"), (j + 1).cast("int").alias("lot_no"),
        F.coalesce(x["c_prod"], F.lit("")).alias("product_code"),
        F.coalesce(C.strip_ws(lot["n_lote"]), F.lit("")).alias("lot"), C.iso_date(lot["d_fab"]).alias("made_on"),
        F.coalesce(C.parse_decimal(lot["q_lote"], C.QUANTITY), quantity).alias("quantity")))


def _item_has_bad_number(x):
    return (C.amount_is_bad(x["q_com"], C.QUANTITY) | C.amount_is_bad(x["v_un_com"], C.UNIT_PRICE)
            | C.amount_is_bad(x["v_prod"], C.MONEY))


def typed_invoices(raw: DataFrame) -> DataFrame:
    """Typed invoice columns and the final reject ``reason`` from raw fields.

    Keeps the raw columns' companions (path, member, run columns) and adds:
    note_key, issued_raw, issued_at (null when unusable), date_imputed,
    tp_nf, note_type, entity_role, tax_id, entity_name, total, items, taxes, lots,
    numbers_ok and reason (null for an accepted document).
    """
    inbound = C.direction("tp_nf") == C.ENTRADA
    numbers_ok = ~(C.amount_is_bad("v_nf", C.MONEY)
                   | F.coalesce(F.exists("raw_items", _item_has_bad_number), F.lit(False)))
    structure = F.col("structure_error")
    if "archive_ok" in raw.columns:
        structure = F.when(~F.col("archive_ok"), F.lit(BAD_ARCHIVE)).otherwise(structure)
    issued_raw = C.issue_raw("dh_emi", "d_emi")
    out = (raw
           .withColumn("issued_raw", issued_raw)
           .withColumn("issued_at", C.issue_time("issued_raw"))
           .withColumn("numbers_ok", F.when(structure.isNull(), numbers_ok))
           .withColumn("reason", F.coalesce(structure, F.when(~F.col("numbers_ok"),
                                                                F.lit(BAD_NUMBER))))
           .withColumn("note_key", F.replace(F.coalesce(F.col("raw_id"), F.lit("")),
                                             F.lit("NFe"), F.lit("")))
           .withColumn("date_imputed", F.col("issued_at").isNull())
           .withColumn("note_type", C.direction("tp_nf"))
           .withColumn("entity_role", C.entity_role("note_type"))
           .withColumn("tax_id", F.when(inbound, F.coalesce(C.empty_to_null("emit_cnpj"),
                                                            F.col("emit_cpf"), F.lit("")))
                       .otherwise(F.coalesce(C.empty_to_null("dest_cnpj"), F.col("dest_cpf"),
                                             F.lit(""))))
           .withColumn("entity_name", F.coalesce(F.when(inbound, F.col("emit_name"))
                                                 .otherwise(F.col("dest_name")), F.lit("")))
           .withColumn("total", C.amount_or_zero("v_nf", C.MONEY))
           .withColumn("raw_items", F.coalesce("raw_items", F.array().cast(T.ArrayType(RAW_ITEM))))
           .withColumn("items", F.transform("raw_items", _typed_item))
           .withColumn("taxes", F.transform("raw_items", _item_tax))
           .withColumn("lots", F.flatten(F.transform("raw_items", _item_lots))))
    return out


INVOICE_COLUMNS = ["note_key", "issued_at", "issued_raw", "date_imputed", "note_type",
                   "entity_name", "tax_id", "total", "items"]


def parse_documents(documents: DataFrame) -> DataFrame:
    """Raw parse plus typing: one row per document, accepted or not (see ``reason``)."""
    return typed_invoices(raw_invoice_fields(documents))
