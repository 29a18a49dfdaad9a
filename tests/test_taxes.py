"""The tax book, number gaps, double bills and subtotals on small ledgers."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from helpers import D, invoice, invoices_df, item, listing_df, nfe_xml, zip_bytes
from notaspark.operators import reports, taxes
from notaspark.plans import importer as I


def taxed(key: str, lines: list[tuple[str | None, str, str]], **kwargs) -> bytes:
    """An invoice, made up for the test, with (CFOP, value, content of imposto) per line."""
    text = nfe_xml(key=key, dets=[dict(cProd="P", xProd="X", **({} if cfop is None else {"CFOP": cfop}), vProd=value)
                                  for cfop, value, _ in lines], **kwargs)
    for _, _, tax in lines:
        text = text.replace("</prod></det>", f"</prod><imposto>{tax}</imposto></det>", 1)
    return text.encode()


def test_taxes_are_read_from_any_group(spark):
    icms = lambda group, *values: f"<ICMS><{group}>" + "".join(f"<vICMS>{v}</vICMS>" for v in values) + f"</{group}></ICMS>"
    first = taxed("NFe1", [("1102", "10.00", icms("ICMS00", "1.80")), (" 1102 ", "5.", icms("ICMS20", " .905 ")),
                           ("5405", "2", icms("ICMS60")), (None, "1", "<IPI><vICMS>9</vICMS></IPI>"),
                           ("1102", "1", icms("ICMS10", "1,5", "2", ""))])
    docs = listing_df(spark, [
        ("file:/a.xml", 1, 0, first), ("file:/b.xml", 1, 1, taxed("NFe1", [("1102", "900", icms("ICMS00", "99"))])),
        ("file:/c.xml", 1, 2, taxed("NFe2", [("5102", "3", icms("ICMSSN101", "1"))], dh_emi="?", tp_nf="1")),
        ("file:/d.xml", 1, 3, taxed("NFe3", [("1102", "x", icms("ICMS00", "1"))]))])
    zips = listing_df(spark, [("file:/z.zip", 1, 4, zip_bytes({"e.xml": taxed("NFe4", [("1102", "4", icms("ICMS00", "0.10"))])}))])
    got = taxes.icms_tax_book(I.all_candidates(docs, zips, ("taxes",))).collect()
    january = dt.date(2025, 1, 1)
    assert sorted(map(tuple, got), key=str) == sorted([
        (january, "entrada", "1102", 4, D("20.00"), D("4.81")), (january, "entrada", "5405", 1, D(2), D(0)),
        (january, "entrada", "", 1, D(1), D(0)), (None, "saida", "5102", 1, D(3), D(1))], key=str)


@pytest.mark.parametrize("per_range", [100_000, 5])
def test_gaps_match_a_walk_over_all_numbers(spark, monkeypatch, per_range):
    monkeypatch.setattr(taxes, "NUMBERS_PER_BUCKET", per_range)
    rng = random.Random(1)
    present = {"001": rng.sample(range(1, 120), 70), "002": [7], "010": [999_999_999, 999_999_990, 999_999_990]}
    keys = [f"352401{'1' * 14}55{series}{number:09}{i:010}" for series, numbers in present.items() for i, number in enumerate(numbers)]
    odd = [(keys[0][:-1], "saida"), ("", "saida"), (keys[0][:25] + "000000500" + keys[0][34:], "entrada"), (keys[0][:-1] + "\n", "saida")]
    rows = [invoice(key, "2024-01-01", kind, "N", "1", 0, []) for key, kind in [(k, "saida") for k in keys] + odd]
    expected = set()
    for series, numbers in present.items():
        ordered = sorted(set(numbers))
        expected |= {("1" * 14, "55", series, a + 1, b - 1, b - a - 1) for a, b in zip(ordered, ordered[1:]) if b - a > 1}
    assert {tuple(r) for r in taxes.invoice_number_gaps(invoices_df(spark, rows)).collect()} == expected


def test_bills_are_compared_with_the_one_before(spark):
    line = [item(1, "P", "x", 1, 5, 5)]
    bills = [("a", "2024-01-31T23:00:00", "1", 5, line), ("b", "2024-03-01T01:00:00", "1", 5, line), ("c", "2024-03-01T01:00:00", "1", 5, []),
             ("d", "2024-06-01", "1", 5, []), ("e", "2024-06-02", "1", 5, []), ("f", "2024-06-02", "2", 5, line),
             ("g", "2024-06-02", "", 5, line), ("h", "2024-06-03", "", 5, line), ("i", "2024-06-02", "1", 0, []), ("j", "2024-06-03", "1", 0, [])]
    rows = [invoice(key, issued, "entrada", "N", tax_id, total, lines) for key, issued, tax_id, total, lines in bills]
    rows.append(invoice("k", "2024-06-02", "saida", "N", "1", 5, []))
    got = taxes.double_billed_invoices(invoices_df(spark, rows)).collect()
    assert {tuple(r) for r in got} == {("b", "a", "1", D(5), 30, True), ("c", "b", "1", D(5), 0, False), ("e", "d", "1", D(5), 1, True)}


def test_every_subtotal_is_the_sum_of_its_invoices(spark):
    rng = random.Random(4)
    rows = [invoice(f"k{i}", f"2024-0{rng.randint(1, 3)}-11", rng.choice(["entrada", "saida"]), "N", rng.choice("123"), rng.randint(0, 99), [])
            for i in range(80)]
    expected = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        month, kind = r[1].date().replace(day=1), r[4]
        entity = ("fornecedor:" if kind == "entrada" else "cliente:") + r[6]
        for level in ((month, kind, entity), (month, kind, None), (month, None, None), (None, kind, entity), (None, kind, None), (None,) * 3):
            sums = expected[level]
            sums[0] += 1
            sums[1 + (kind == "saida")] += r[7]
    got = reports.financial_totals_by_level(invoices_df(spark, rows)).collect()
    assert len(got) == len(expected)
    assert {tuple(r[:3]): [r.invoices, r.entrada, r.saida] for r in got} == expected
    assert all(r.saldo == r.entrada - r.saida for r in got)
    assert [tuple(r) for r in reports.financial_totals_by_level(invoices_df(spark, [])).collect()] == [(None, None, None, 0, 0, 0, 0)]
