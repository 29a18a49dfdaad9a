"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRADA = "entrada"   # inbound invoice: a purchase, raises stock
SAIDA = "saida"       # outbound invoice: a sale, lowers stock
SUPPLIER = "fornecedor"
CUSTOMER = "cliente"

# Spark types of the ledger's numbers: money with cents, quantities with four
# decimals, unit prices with ten, and the widened types of sums.
MONEY = "decimal(15,2)"
QUANTITY = "decimal(15,4)"
UNIT_PRICE = "decimal(21,10)"
MONEY_SUM = "decimal(38,2)"
QUANTITY_SUM = "decimal(38,4)"

# A plain or exponent-form decimal number with an optional sign and a dot before,
# between or after the digits; `.`, `nan`, `inf`, commas and words do not match.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An ISO issue time: a date, or a date and time with optional seconds and
# fraction, optionally followed by `Z` or a `+HH:MM` / `-HH:MM` offset.
ISO_ISSUE_TIME = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
                  r"(T([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)(Z|[+-][0-9]{2}:[0-9]{2})?)?\z")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks); null stays null."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def empty_to_null(c) -> Column:
    return F.nullif(col_of(c), F.lit(""))


def parse_decimal(text, decimal_type: str) -> Column:
    """Read trimmed decimal text exactly, rounding half-up to the type's scale.

    Null when the text is not a finite decimal number or does not fit the type;
    callers decide whether null means "reject" or "absent".
    """
    t = strip_ws(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(decimal_type))


def amount_or_zero(text, decimal_type: str) -> Column:
    """Invoice numbers: an absent element is 0; present text must parse."""
    return F.when(col_of(text).isNull(), F.lit(0).cast(decimal_type)).otherwise(
        parse_decimal(text, decimal_type))


def amount_is_bad(text, decimal_type: str) -> Column:
    """True when an invoice number is present but empty, invalid or too large."""
    return col_of(text).isNotNull() & parse_decimal(text, decimal_type).isNull()


def iso_date(text) -> Column:
    """The date of trimmed ``yyyy-MM-dd`` text; null if it is none."""
    t = strip_ws(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), t.try_cast("date"))


def issue_raw(dh_emi, d_emi) -> Column:
    """`dhEmi` text when present and non-empty, else `dEmi` text likewise, else null."""
    return F.coalesce(empty_to_null(dh_emi), empty_to_null(d_emi))


def issue_time(raw) -> Column:
    """Wall-clock issue time from ISO text, dropping any offset; null if unusable.

    ``2025-01-31T23:00:00-03:00`` is 2025-01-31 23:00; a date alone is midnight.
    """
    r = col_of(raw)
    day = F.regexp_extract(r, ISO_ISSUE_TIME, 1)
    clock = F.regexp_extract(r, ISO_ISSUE_TIME, 3)
    local = F.when(clock == "", day).otherwise(F.concat(day, F.lit(" "), clock))
    return F.when(r.rlike(ISO_ISSUE_TIME), local.try_cast("timestamp_ntz"))


def direction(tp_nf) -> Column:
    """`entrada` when the trimmed tpNF is exactly "0", otherwise `saida`."""
    return F.when(strip_ws(tp_nf) == "0", F.lit(ENTRADA)).otherwise(F.lit(SAIDA))


def entity_role(note_type) -> Column:
    """Inbound invoices name a supplier, outbound ones a customer."""
    return F.when(col_of(note_type) == ENTRADA, F.lit(SUPPLIER)).otherwise(F.lit(CUSTOMER))


def entity_id(note_type, tax_id) -> Column:
    """Natural id of a counterparty: role, a colon, and the tax id verbatim."""
    return F.concat(entity_role(note_type), F.lit(":"), col_of(tax_id))


def signed_quantity(note_type, quantity) -> Column:
    """Stock effect of an invoice line: + for entrada, - for saida."""
    q = col_of(quantity)
    return F.when(col_of(note_type) == ENTRADA, q).otherwise(-q)


def import_order(batch_id="batch_id", source_rank="source_rank", path="path",
                 member="member") -> Column:
    """Sort key of "first seen": run, source rank, path, archive member (nulls last)."""
    m = col_of(member)
    return F.struct(col_of(batch_id).alias("batch_id"), col_of(source_rank).alias("source_rank"),
                    col_of(path).alias("path"), m.isNull().alias("member_missing"),
                    m.alias("member"))


def day_start(d) -> Column:
    """Midnight of a calendar date, as a timestamp_ntz literal.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(f"{as_date(d).isoformat()} 00:00:00").cast("timestamp_ntz")


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def issued_within(start_date=None, end_date=None, ts="issued_at") -> Column:
    """Calendar date of `ts` between the optional bounds, both days included whole.

    Written as a half-open range on the timestamp so Parquet can skip row groups.
    """
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (F.col(ts) >= day_start(start_date))
    if end_date is not None:
        end_next = as_date(end_date) + dt.timedelta(days=1)
        cond = cond & (F.col(ts) < day_start(end_next))
    return cond


def month_of(ts) -> Column:
    """First day of the calendar month of a wall-clock timestamp."""
    return F.trunc(F.to_date(col_of(ts)), "month")


def two_decimals_text(c) -> Column:
    """Money as text with exactly two decimals, a dot and no thousands separator."""
    return col_of(c).cast(MONEY_SUM).cast("string")


def uniform_hash(seed: int, *cols) -> Column:
    """A reproducible pseudo-random number in [0, 1) from row content and a seed."""
    h = F.xxhash64(F.lit(seed), *[col_of(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def clock_text(ts, between: str = " ") -> Column:
    """A wall-clock time as ``yyyy-MM-dd HH:mm:ss``, whatever the session's time zone."""
    text = col_of(ts).cast("timestamp_ntz").cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit(between), F.substring(text, 12, 8))


def micros_text(ts) -> Column:
    """The six digits after a wall-clock time's seconds."""
    return F.rpad(F.substring(col_of(ts).cast("timestamp_ntz").cast("string"), 21, 6), 6, "0")
