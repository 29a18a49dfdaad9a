"""Importing invoice documents into the ledger, first-wins on access key.

An import reads runs of loose files and ZIP archives (see
:mod:`notaspark.sources.files`), parses every document on the executors, and
decides one outcome per document:

* ``error`` with the reject reason when the document (or its archive) is bad;
* ``duplicated`` when its key is already stored or belongs to an earlier valid
  document in import order (run, source rank, path, member);
* ``inserted`` otherwise.

The decision is two aggregations keyed by access key. Stored keys are first
reduced to those the incoming documents carry (a semi join; AQE broadcasts the
incoming key set when it is small), so an import never shuffles the whole
store. The earliest document per key is a ``min`` aggregate that combines
map-side, so a key shared by many documents (the empty key of documents
without ``Id``) cannot overload one task.

:class:`LedgerStore` writes the results: invoices partitioned by import run (or a few
consecutive ones) and issue month, outcome rows per run, the stock after them, and commit markers written
last, so a restarted import redoes only runs without a marker and never inserts twice.
Nothing is overwritten or deleted: a retried run writes a new attempt.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notaspark.functions import columns as C
from notaspark.session import materialize
from notaspark.operators import ledger as L
from notaspark.plans.commits import CommitLog
from notaspark.sources import nfe_xml as X
from notaspark.sources.archives import expand_archives, is_xml_path
from notaspark.sources.files import first_listing_per_path

INSERTED = "inserted"
DUPLICATED = "duplicated"
ERROR = "error"

# Steps in which pending runs are stored: more runs make them larger, not more.
IMPORT_STEPS = 4

# Run folders that one write of invoices makes at most. With more runs, consecutive ones
# share a folder, so a long backlog does not end in thousands of tiny files.
RUN_FOLDERS = 4

CANDIDATE_COLUMNS = ["batch_id", "source_rank", "path", "member", "modified_at", "reason",
                     "note_key", "raw_id", "tp_nf", "entity_role"] + [
    c for c in X.INVOICE_COLUMNS if c != "note_key"]

STORED_COLUMNS = ["note_key", "issued_at", "issued_raw", "date_imputed", "note_type",
                  "entity_name", "tax_id", "total", "items", "batch_id", "source_rank", "path",
                  "member"]


def _candidates(parsed: DataFrame, extra: tuple[str, ...]) -> DataFrame:
    out = parsed
    if "member" not in out.columns:
        out = out.withColumn("member", F.lit(None).cast("string"))
    out = out.withColumn("note_key", F.when(F.col("reason").isNull(), F.col("note_key")))
    return out.select(*CANDIDATE_COLUMNS, *extra)


def _dealt(files: DataFrame) -> DataFrame:
    """Listed files dealt out to the tasks of a shuffle by path.

    A table in import order keeps the files of a run side by side, often in one block that one
    task reads. Without this, that task alone would parse them.
    """
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")


def loose_candidates(documents: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parsed loose `.xml` files, each path once (its first listing).

    ``extra`` names further columns of the parsed documents to keep.
    """
    xml = documents.where(is_xml_path(F.col("path"))).select(
        "path", "batch_id", "source_rank", "modified_at", "content")
    return _candidates(X.parse_documents(_dealt(first_listing_per_path(xml))), extra)


def directory_candidates(documents: DataFrame, directory: str) -> DataFrame:
    """Parsed loose `.xml` files whose path starts with ``directory``."""
    return loose_candidates(documents.where(F.col("path").startswith(directory)))


def archive_candidates(archives: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parsed `.xml` members of `.zip` archives, plus one row per unreadable archive."""
    members = expand_archives(_dealt(archives.select(
        "path", "batch_id", "source_rank", "modified_at", "content")))
    return _candidates(X.parse_documents(members.drop("size")), extra)


def all_candidates(documents: DataFrame, archives: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return loose_candidates(documents, extra).unionByName(archive_candidates(archives, extra))


def import_outcomes(candidates: DataFrame, stored_keys: DataFrame,
                    staged: bool = False) -> DataFrame:
    """Candidates with ``status`` and ``is_new`` added.

    ``candidates`` is read several times, so unless it is already a stored
    table (``staged``) it is computed once and checkpointed: XML parsing runs
    once per document.
    """
    if not staged:
        candidates = materialize(candidates)
    valid = candidates.where(F.col("reason").isNull())
    first = valid.groupBy("note_key").agg(F.min(C.import_order()).alias("first_order"))
    stored_hit = (stored_keys.select("note_key")
                  .join(first.select("note_key"), "note_key", "left_semi")
                  .distinct().withColumn("stored", F.lit(True)))
    first = first.join(stored_hit, "note_key", "left")
    decided = (valid.join(first, "note_key", "inner")
               .withColumn("is_new", F.col("stored").isNull()
                           & (C.import_order() == F.col("first_order")))
               .withColumn("status", F.when(F.col("is_new"), F.lit(INSERTED))
                           .otherwise(F.lit(DUPLICATED)))
               .drop("first_order", "stored"))
    errors = (candidates.where(F.col("reason").isNotNull())
              .withColumn("is_new", F.lit(False)).withColumn("status", F.lit(ERROR)))
    return decided.unionByName(errors)


OUTCOME_COLUMNS = ["batch_id", "path", "member", "note_key", "status", "reason"]
OUTCOME_SCHEMA = ("batch_id bigint, path string, member string, note_key string, "
                  "status string, reason string")


def outcome_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.select(*OUTCOME_COLUMNS)


def run_times(documents: DataFrame, archives: DataFrame | None) -> DataFrame:
    """Time of each run: the latest modification of its loose files, of its archives if it has none."""
    listed = documents.select("batch_id", F.lit(1).alias("loose"), "modified_at")
    if archives is not None:
        listed = listed.unionByName(archives.select("batch_id", F.lit(0).alias("loose"), "modified_at"))
    latest = F.max(F.struct("loose", "modified_at"))
    return listed.groupBy("batch_id").agg(latest.alias("last")).select("batch_id", F.col("last.modified_at").alias("run_time"))


def new_invoices(outcomes: DataFrame) -> DataFrame:
    """Inserted documents as stored-invoice rows; an unreadable date takes the run time."""
    return (outcomes.where(F.col("status") == INSERTED)
            .withColumn("issued_at", F.when(F.col("date_imputed"), F.col("run_time"))
                        .otherwise(F.col("issued_at")))
            .select(*STORED_COLUMNS))


def run_folder(runs: list[int]) -> Column:
    """The ``run`` folder of a row: the first run of its group of consecutive ``runs`` (sorted)."""
    firsts = runs[::max(1, math.ceil(len(runs) / RUN_FOLDERS))]
    return F.array_max(F.filter(F.array(*map(F.lit, firsts)).cast("array<bigint>"), lambda run: run <= F.col("batch_id")))


def lines_digest(items: str) -> Column:
    """A digest of invoice lines; two are equal if the lines are, one by one and in order."""
    return F.sha2(F.to_json(F.transform(items, lambda x: F.struct(
        x["product_code"].alias("product_code"), x["description"].alias("description"),
        x["quantity"].cast(C.QUANTITY).alias("quantity"), x["unit_price"].cast(C.UNIT_PRICE).alias("unit_price"),
        x["total"].cast(C.MONEY).alias("total")))), 256)


def with_lines_digest(invoices: DataFrame) -> DataFrame:
    """``items`` replaced by their digest ``lines``, so that joins and sorts move short rows."""
    return invoices.withColumn("lines", lines_digest("items")).drop("items")


def duplicate_key_conflicts(outcomes: DataFrame, stored: DataFrame) -> DataFrame:
    """Duplicates whose total or lines differ from the copy the ledger kept.

    ``outcomes`` may come from candidates that hold a digest already.
    """
    if "lines" not in outcomes.columns:
        outcomes = with_lines_digest(outcomes)
    # Stored first: within one plan, every use of them would sort all documents again in the same task.
    dups = materialize(outcomes.where(F.col("status") == DUPLICATED).select("path", "note_key", "total", "lines"),
                       "duplicates")
    keys = dups.select("note_key").distinct()
    copy = ["note_key", "path", "total", "lines"]
    kept_stored = with_lines_digest(stored).select(*copy, F.lit(0).alias("src"))
    kept_new = outcomes.where(F.col("status") == INSERTED).select(*copy, F.lit(1).alias("src"))
    kept = (kept_stored.unionByName(kept_new).join(keys, "note_key", "left_semi").groupBy("note_key")
            .agg(F.min_by(F.struct(F.col("path").alias("kept_path"), F.col("total").alias("kept_total"),
                                   F.col("lines").alias("kept_lines")), "src").alias("k"))
            .select("note_key", "k.*"))
    return (dups.join(kept, "note_key", "inner")
            .select("path", "note_key", "kept_path",
                    (F.col("total") == F.col("kept_total")).alias("same_total"),
                    (F.col("lines") == F.col("kept_lines")).alias("same_items"),
                    "total", "kept_total"))


def import_summary(outcomes: DataFrame) -> DataFrame:
    """Inserted, duplicated and failed documents, and the total processed."""
    return outcomes.agg(*_status_counts()).withColumn(
        "processed", F.col("inserted") + F.col("duplicated") + F.col("errors"))


def outcomes_by_batch(outcomes: DataFrame) -> DataFrame:
    return (outcomes.groupBy("batch_id").agg(*_status_counts())
            .withColumn("processed", F.col("inserted") + F.col("duplicated") + F.col("errors")))


def _status_counts():
    return [F.count_if(F.col("status") == INSERTED).alias("inserted"),
            F.count_if(F.col("status") == DUPLICATED).alias("duplicated"),
            F.count_if(F.col("status") == ERROR).alias("errors")]


def reject_reason_summary(rejects: DataFrame) -> DataFrame:
    """Rejected documents per run and reason, with the smallest path as a sample."""
    return (rejects.groupBy("batch_id", "reason")
            .agg(F.count(F.lit(1)).alias("documents"), F.min("path").alias("sample_path")))


# ------------------------------------------------------------------ the store


class LedgerStore:
    """A folder holding the ledger's facts, written one commit at a time.

    A commit holds one run (batch import), one micro-batch (streaming import), one
    set of manual registrations, or all of these that are pending (``reconcile``).
    It is one :class:`~notaspark.plans.commits.CommitLog` attempt: the ``outcomes``,
    the new ``invoices`` (partitioned by run and issue month, see :func:`run_folder`), registrations, and the
    ``stock`` balances after it (of commits marked together, after the last one);
    readers only see committed attempts. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, root: str, base_invoices: DataFrame | None = None,
                 adjustments: DataFrame | None = None):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.base = base_invoices
        self.adjustments = adjustments

    def committed(self) -> list[int]:
        return sorted(self.log.committed())

    def invoices(self) -> DataFrame:
        """All stored invoices: the base table plus every committed import.

        Carries ``issue_month`` (the partition column of committed imports), so
        period filters prune month folders.
        """
        new = self.imported()
        if self.base is None:
            if new is None:
                raise ValueError("empty ledger store")
            return new
        base = self.base.select(*STORED_COLUMNS).withColumn("issue_month",
                                                            C.month_of("issued_at"))
        return base if new is None else base.unionByName(new)

    def imported(self) -> DataFrame | None:
        """Invoices of every committed import, without the base table; None if there are none."""
        new = self.log.read("invoices")
        return None if new is None else new.select(*STORED_COLUMNS, "issue_month")

    def outcomes(self) -> DataFrame:
        """Outcome rows of every committed import."""
        out = self.log.read("outcomes")
        if out is None:
            return self.spark.createDataFrame([], OUTCOME_SCHEMA)
        return out.select(*OUTCOME_COLUMNS)

    def stock(self) -> DataFrame | None:
        """Stock balances after the latest commit."""
        commits = self.committed()
        if not commits:
            return None
        return self.log.read("stock", [commits[-1]]).select("product_code", "stock_quantity")

    def import_runs(self, documents: DataFrame, archives: DataFrame | None = None,
                    selection: str = "run") -> list[int]:
        """Import every run (batch_id) not yet committed and return their numbers.

        All of them are parsed and decided in one pass, in import order. Each is a commit
        of its own; they are written in a few steps, so the number of Spark jobs does not
        grow with the runs, and a failure loses only the steps from there on.
        ``selection`` names what part of a run the listings hold, such as one
        directory, so that importing the part does not mark the whole run as done.
        """
        runs = self._pending(documents, archives, selection)
        if runs:
            sources, first = list(runs), self.log.next_commit(next(iter(runs)))
            size = math.ceil(len(runs) / IMPORT_STEPS)
            places = self.spark.createDataFrame(
                [(run, i // size) for i, run in enumerate(runs.values())], "batch_id bigint, step int")
            outcomes = materialize(self._decide(documents, archives, list(runs.values()))
                                   .join(F.broadcast(places), "batch_id"), "outcomes", ["step"])
            balances = None
            for step, start in enumerate(range(0, len(runs), size)):
                attempt, stored = self.log.new_attempt(), sources[start:start + size]
                commits = range(first + start, first + start + len(stored))
                moves = self._put_invoices(commits[-1], attempt, outcomes.where(F.col("step") == step),
                                           [runs[source] for source in stored])
                balances = self._finish(commits, attempt, moves, *stored, prior=balances)
        return list(runs.values())

    def import_commit(self, source: str, documents: DataFrame,
                      archives: DataFrame | None) -> bool:
        """Import one set of listed files as one commit; False if ``source`` is already committed.

        ``source`` names the set, such as a micro-batch with its stream.
        """
        commit = self.log.next_commit(source)
        if commit is None:
            return False
        attempt = self.log.new_attempt()
        outcomes = materialize(self._decide(documents, archives), "outcomes")
        runs = [r["batch_id"] for r in outcomes.select("batch_id").distinct().orderBy("batch_id").collect()]
        self._finish(commit, attempt, self._put_invoices(commit, attempt, outcomes, runs), source)
        return True

    def register_products(self, adjustments: DataFrame, source: str) -> bool:
        """Store manual registrations as one commit; False if ``source`` is already committed."""
        commit = self.log.next_commit(source)
        if commit is None:
            return False
        attempt = self.log.new_attempt()
        self._finish(commit, attempt, self._put_registrations(commit, attempt, adjustments, self.invoices()), source)
        return True

    def reconcile(self, documents: DataFrame, archives: DataFrame, adjustments: DataFrame) -> bool:
        """Store all pending runs and registrations together; False if there are none.

        They share one commit, so a failure leaves neither of them in the ledger.
        """
        runs = self._pending(documents, archives, "run")
        entries = self.not_yet_registered(adjustments)
        if not runs and entries.isEmpty():
            return False
        sources = [*runs, f"registrations/{len(self.log.committed()) + 1}"]
        commit, attempt = self.log.next_commit(sources[-1]), self.log.new_attempt()
        outcomes = materialize(self._decide(documents, archives, list(runs.values())), "outcomes")
        moves = self._put_invoices(commit, attempt, outcomes, list(runs.values()))
        invoices = self.invoices().select(*STORED_COLUMNS).unionByName(new_invoices(outcomes))
        self._finish(commit, attempt, moves.unionByName(
            self._put_registrations(commit, attempt, entries, invoices)), *sources)
        return True

    def registrations(self) -> DataFrame | None:
        """Every committed registration entry with its verdict; None if there are none."""
        return self.log.read("entries")

    def not_yet_registered(self, adjustments: DataFrame) -> DataFrame:
        """Entries, known by their ``seq``, that no commit holds."""
        stored = self.registrations()
        return adjustments if stored is None else adjustments.join(stored.select("seq"), "seq", "left_anti")

    def next_run(self) -> int:
        """A run number above every stored one, so that new invoices sort last."""
        return (self.invoices().agg(F.max("batch_id")).first()[0] or 0) + 1

    def _pending(self, documents: DataFrame, archives: DataFrame | None, selection: str) -> dict[str, int]:
        """Runs of the listings that are not committed: source name to run number, in order."""
        listed = documents.select("batch_id")
        if archives is not None:
            listed = listed.unionByName(archives.select("batch_id"))
        runs = {f"{selection}/{r['batch_id']}": r["batch_id"]
                for r in listed.distinct().orderBy("batch_id").collect()}
        return {source: runs[source] for source in self.log.missing(list(runs))}

    def _not_yet_listed(self, listing: DataFrame) -> DataFrame:
        """Files without an outcome from an earlier commit; with no such commit, nothing is shuffled."""
        earlier = self.log.read("outcomes")
        return listing if earlier is None else listing.join(earlier.select("path").distinct(), "path", "left_anti")

    def _decide(self, documents: DataFrame, archives: DataFrame | None, runs: list[int] | None = None) -> DataFrame:
        """Parse listed files once and decide each against everything stored so far.

        Returns outcomes with the invoice columns and ``run_time``.
        """
        times = run_times(documents, archives)
        if runs is not None:
            documents = documents.where(F.col("batch_id").isin(runs))
            archives = None if archives is None else archives.where(F.col("batch_id").isin(runs))
        candidates = loose_candidates(self._not_yet_listed(documents))
        if archives is not None:
            candidates = candidates.unionByName(archive_candidates(self._not_yet_listed(archives)))
        outcomes = import_outcomes(candidates, self.invoices().select("note_key"))
        return outcomes.join(times, "batch_id", "left")

    def _put_invoices(self, commit: int, attempt: str, outcomes: DataFrame, runs: list[int]) -> DataFrame:
        """Write outcomes and new invoices of ``runs`` (sorted); returns their stock movements.

        Runs stored together lie below the last one's ``commit``.
        """
        self.log.write("outcomes", commit, attempt, outcomes.select(*OUTCOME_COLUMNS))
        rows = new_invoices(outcomes)
        folders = rows.withColumns({"run": run_folder(runs), "issue_month": C.month_of("issued_at")})
        self.log.write("invoices", commit, attempt, folders.hint("rebalance", F.col("run"), F.col("issue_month")),
                       ["run", "issue_month"])
        return L.note_lines(rows, "note_type").select(
            "product_code",
            C.signed_quantity("note_type", "quantity").cast(C.QUANTITY_SUM).alias("movement"))

    def _put_registrations(self, commit: int, attempt: str, adjustments: DataFrame,
                           invoices: DataFrame) -> DataFrame:
        """Write registrations; returns their stock movements.

        Every entry is kept with its verdict (``entries``), accepted ones with their stock
        change (``movements``) and, if ``invoices`` and earlier entries lack the code, with
        their first description (``products``).
        """
        entries = self._written("entries", commit, attempt, L.validate_adjustments(adjustments))
        accepted = entries.where(F.col("status") == L.ADJ_ACCEPTED)
        moves = self._written("movements", commit, attempt, accepted.where("quantity != 0").select(
            "seq", "product_code", F.col("quantity").cast(C.QUANTITY_SUM).alias("movement")))
        known = L.build_products(invoices, self.adjustments).select("product_code")
        registered = self.log.read("products")
        if registered is not None:
            known = known.unionByName(registered.select("product_code"))
        first = accepted.groupBy("product_code").agg(
            F.min_by("description", F.struct("batch_id", "seq")).alias("description"))
        self.log.write("products", commit, attempt, first.join(known, "product_code", "left_anti"))
        return moves.select("product_code", "movement")

    def _written(self, table: str, commit: int, attempt: str, df: DataFrame) -> DataFrame:
        """Write part of an attempt and read it back, so that it is computed once."""
        self.log.write(table, commit, attempt, df)
        return self.spark.read.schema(df.schema).parquet(
            f"{self.log.root}/{table}/commit={commit}/attempt={attempt}")

    def _finish(self, commit: int | range, attempt: str, moves: DataFrame, *sources: str,
                prior: DataFrame | None = None) -> DataFrame:
        """Write and return the balances after the commit, then mark it for all ``sources``.

        A range of commits, one for each source, becomes readable as a whole; the balances
        are those after its last one.
        They are the balances ``prior``, by default the latest ones stored, plus ``moves``.
        """
        if prior is None:
            prior = self.stock()
        if prior is None:
            prior = L.stock_balances(self.base, self.adjustments)
        last = commit if isinstance(commit, int) else commit[-1]
        balances = self._written("stock", last, attempt, L.stock_from_movements(
            prior.select("product_code", F.col("stock_quantity").alias("movement")).unionByName(moves)))
        self.log.mark(commit, attempt, *sources)
        return balances
