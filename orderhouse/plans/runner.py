"""The warehouse load as a rerunnable job: one run per landed export, in order.

Each run of export ``k``:

1. skips the export when a feed file did not land, naming the missing files;
2. creates the seven tables when absent;
3. stages its three files; if any breaks a staging rule the run changes nothing;
4. replaces the three staging tables, upserts the export's customer
   dimension rows and prepares its order facts (run as concurrent jobs);
5. checks that every order's customer is in the stored dimension; any
   orphan order ends the run here (the dimension stays upserted);
6. lets the order facts take effect; then, concurrently, the lines whose order is
   stored (counting the orphan lines it drops) and the mart rows of orders
   and customers that changed since the last mart upsert;
7. validates the stored mart and records the run as complete.

An upsert looks only at stored rows with a submitted key, writes only the
keys it inserts or changes, and counts them in the same job. Hashes of the
export's keys are sent to the stored rows, so a run exchanges what it submits
and changes, however much is stored. Only an export with more than
``FEW_KEYS`` rows of a feed has the stored rows exchanged. Writes take effect by ``orderhouse.sources.tables``, so a
failed or interrupted step leaves each table at its previous complete
version, and a restart continues with the first export that has no
completion record; an interrupted run is redone in full, which upserts
make harmless. An upsert that changes nothing writes nothing, so a
repeated run leaves every table as it was.

Staging judges every landed file in one parallel pass up front (files
are judged independently, so this equals judging them run by run); the
runs then take their export's rows from that pass. Only exports still to
be run are staged.

An export that was skipped or failed is run again once its files have
changed. If newer exports were applied meanwhile, its rows must not
replace theirs, so the tables are then brought to what loading all
exports in order gives, which the closed-form replay computes. The same
happens when exports are withdrawn. Only keys that differ are written, to
all tables at once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators import quality as Q
from orderhouse.operators import upsert as U
from orderhouse.operators import warehouse as W
from orderhouse.operators.staging import Staging, broken_rules, build_staging, rejected_rows
from orderhouse.plans.history import run_report
from orderhouse.plans.replay import replay
from orderhouse.schemas import (
    CUSTOMERS,
    DIM_CUSTOMER,
    FACT_ORDER,
    FACT_ORDER_ITEM,
    FEEDS,
    FINAL_ORDERS,
    ITEMS,
    ORDERS,
    STAGING_TABLES,
    TableSpec,
    WAREHOUSE_TABLES,
)
from orderhouse.sources.feeds import Landing
from orderhouse.sources.tables import TableStore, Transaction, cut_to

STEPS = ("staging", "dim_customer", "fact_order", "fact_order_item", "final_orders", "validate")
PROGRESS = "_progress"
WITHDRAWN = "_withdrawn"
STAGED = "_staged"
MART = "_mart"
#: The hashes of so many keys, some 300 MB in memory, are sent to every task rather than exchange the stored rows.
FEW_KEYS = 4_000_000
#: So many customer rows take about as much.
FEW_CUSTOMERS = 1_000_000


class StopRequested(RuntimeError):
    """Raised between two steps when a run is asked to stop there."""


@dataclass
class RunRecord:
    """What one run did: outcome, rows submitted per table, orphans, validation, change counts."""

    export_id: int
    outcome: str
    missing: list[str] = field(default_factory=list)
    dim_rows: int | None = None
    fact_order_rows: int | None = None
    fact_order_item_rows: int | None = None
    orphan_items: int | None = None
    final_orders_rows: int | None = None
    validation_passed: bool | None = None
    first_failure: str | None = None
    changes: dict[str, list[int]] = field(default_factory=dict)
    files: list[str] = field(default_factory=list)

    def as_dict(self) -> dict:
        return dict(self.__dict__)


class WarehouseRunner:
    """Runs landed exports into a versioned warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str, landing: Landing, staging: Staging | None = None):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.withdrawn = {r["export_id"] for r in self.store.records(WITHDRAWN).values()}
        self.landing = landing.without_exports(self.withdrawn)
        self.staging = staging.without_exports(self.withdrawn) if staging else None
        # One row per landed file: which files each export has, and when they landed.
        self.files: dict[int, list[str]] = {}
        for f in self.landing.manifest.select("export_id", "file_path", "landed_at").collect():
            self.files.setdefault(f["export_id"], []).append(f"{f['file_path']} {f['landed_at']}")
        self.log: list[RunRecord] = []

    # ------------------------------------------------------------ driving

    def export_ids(self) -> list[int]:
        return sorted(self.files)

    def completed(self) -> set[int]:
        """Exports not to be run again: applied ones, and others whose files are still the same."""
        return {r.export_id for r in self.run_log() if r.outcome == "applied" or r.files == sorted(self.files.get(r.export_id, []))}

    def run_all(self, repeat: int = 1, stop_at: tuple[int, str] | None = None, only: list[int] | None = None) -> list[RunRecord]:
        """Run every export without a completion record, in order, each ``repeat`` times."""
        if any(not r["settled"] for r in self.store.records(WITHDRAWN).values()):
            self._settle_withdrawals()
        done = self.completed()
        pending = [k for k in only or self.export_ids() if k not in done]
        applied = max((r.export_id for r in self.run_log() if r.outcome == "applied"), default=None)
        if applied is not None and any(k < applied for k in pending):
            return self._reconcile()
        self._stage(pending)
        for k in pending:
            for _ in range(repeat):
                self.run_export(k, stop_at)
        return self.log

    def withdraw(self, export_ids: list[int]) -> None:
        """Take exports out of the warehouse, as if they had never landed, and never load them again.

        Withdrawing an export twice, or one that loaded nothing, changes no table.
        """
        for k in export_ids:
            if k not in self.withdrawn:
                loaded = any(r.export_id == k and r.outcome in ("applied", "fact_order_failed") for r in self.run_log())
                self._note_withdrawal(k, settled=not loaded)
        self._leave_out(set(export_ids))
        self._settle_withdrawals()

    def table(self, spec: TableSpec) -> DataFrame:
        return self.store.read(spec)

    # ------------------------------------------------------------ all exports at once

    def _note_withdrawal(self, k: int, settled: bool) -> None:
        self.store.record(WITHDRAWN, f"export-{k:06d}", {"export_id": k, "settled": settled})

    def _leave_out(self, export_ids: set[int]) -> None:
        self.withdrawn |= export_ids
        self.landing = self.landing.without_exports(export_ids)
        self.staging = self.staging.without_exports(export_ids) if self.staging else None
        self.files = {k: f for k, f in self.files.items() if k not in export_ids}

    def _settle_withdrawals(self) -> None:
        """Bring the tables to what they are without the withdrawn exports; a stop before the end is made good by the next run."""
        open_ids = [r["export_id"] for r in self.store.records(WITHDRAWN).values() if not r["settled"]]
        if open_ids:
            done = self.completed()
            self._reconcile([k for k in self.export_ids() if k in done])
            for k in open_ids:
                self._note_withdrawal(k, settled=True)

    def _reconcile(self, export_ids: list[int] | None = None) -> list[RunRecord]:
        """Bring the tables and the run log to what loading these exports (by default, all) in order gives."""
        export_ids = self.export_ids() if export_ids is None else export_ids
        landing = self.landing.only_exports(export_ids)
        covered = self.staging is not None and {e.export_id for e in self.staging.exports} >= set(export_ids)
        staging = self.staging.only_exports(export_ids) if covered else build_staging(landing)
        self.create_tables()
        whole = replay(landing, staging)
        with self.store.transaction() as writes:
            for spec in (DIM_CUSTOMER, FACT_ORDER, FACT_ORDER_ITEM):
                U.replace_rows(writes, spec, whole.tables()[spec.name])
            # Unless later runs stopped at the key check, the mart is what the tables just written give.
            current = whole.applied_ids and whole.applied_ids[-1] == whole.run_ids[-1]
            U.replace_rows(writes, FINAL_ORDERS, W.mart_rows(writes.read(FACT_ORDER), writes.read(DIM_CUSTOMER)) if current else whole.final_orders)
            newest = whole.run_ids[-1:]
            for feed in FEEDS if newest else ():
                writes.write(STAGING_TABLES[feed], self._staged(feed, newest[0], staging), "full")
        if newest:
            self.store.record(STAGED, "current", self._landed(newest[0]))
        before = {r.export_id: r for r in self.run_log()}
        for row in run_report(whole).orderBy("export_id").collect():
            k = row["export_id"]
            rec = RunRecord(**row.asDict(), missing=self._missing(k))
            if rec.outcome == "staging_failed":
                known = before.get(k)
                seen = known is not None and known.outcome == rec.outcome and known.files == sorted(self.files[k])
                self._reject(rec, staging, keep_rows=not seen)
            elif rec.outcome == "fact_order_failed":
                rec.first_failure = _unknown_customers(whole.orphan_orders.where(F.col("export_id") == k).count())
            elif rec.validation_passed is False:
                rec.first_failure = "final_orders: see validate_final_orders"
            self._finish(rec)
        return self.log

    # ------------------------------------------------------------ one run

    def _stage(self, export_ids: list[int]) -> None:
        """Judge the files of these exports, unless the runner already has them."""
        if self.staging is None and export_ids:
            # The mart also needs the customers of runs that stopped after the dimension.
            self.staging = build_staging(self.landing.only_exports(sorted({*export_ids, *self._stopped_before(min(export_ids))})))

    def _stopped_before(self, k: int) -> list[int]:
        """Runs since the last applied one before ``k`` that upserted the dimension but not the mart."""
        out = []
        for rec in reversed(self.run_log()):
            if rec.export_id < k:
                if rec.outcome == "applied":
                    break
                if rec.outcome == "fact_order_failed":
                    out.append(rec.export_id)
        return out

    def _stop(self, k: int, step: str, stop_at) -> None:
        if stop_at is not None and stop_at == (k, step):
            raise StopRequested(f"stopped after {step} of export {k}")

    def create_tables(self) -> None:
        for spec in WAREHOUSE_TABLES:
            self.store.create_if_absent(spec)

    def _missing(self, k: int) -> list[str]:
        landed = {f.rsplit(" ", 2)[0].rsplit("/", 1)[-1] for f in self.files[k]}
        return sorted(set(FEEDS) - landed)

    def _reject(self, rec: RunRecord, staging: Staging, keep_rows: bool = True) -> None:
        """Name the broken rules of an export that does not stage, and set its bad rows aside."""
        rec.outcome = "staging_failed"
        rec.first_failure = broken_rules(staging, rec.export_id)
        if keep_rows:
            self.store.write_aside("quarantine", rejected_rows(staging, rec.export_id))

    def run_export(self, k: int, stop_at: tuple[int, str] | None = None) -> RunRecord:
        self._stage([k])
        if all(e.export_id != k for e in self.staging.exports):
            self.staging = build_staging(self.landing)
        status = next(e for e in self.staging.exports if e.export_id == k)
        rec = RunRecord(k, "applied")
        if not status.proceed:
            rec.outcome, rec.missing = "skipped", self._missing(k)
            return self._finish(rec)
        self.create_tables()
        if not status.staging_ok:
            self._reject(rec, self.staging)
            return self._finish(rec)

        customers, orders, items = (self._staged(f, k) for f in (CUSTOMERS, ORDERS, ITEMS))
        since = [k, *self._stopped_before(k)]
        rows = {f: sum(self.staging.file_rows.get((e, f), 0) for e in since) for f in FEEDS}
        few = {f: n <= FEW_KEYS for f, n in rows.items()}

        # Staging tables, dimension and facts are written by concurrent jobs; the facts take effect only if the key check passes.
        dim_rows = W.align(W.dim_customer_rows(customers, orders, items), DIM_CUSTOMER)
        fact_rows = W.align(W.fact_order_rows(orders, items), FACT_ORDER)
        facts, stored_orders = self.store.transaction(), self.store.row_count(FACT_ORDER)
        with ThreadPoolExecutor(max_workers=3) as pool:
            dim = pool.submit(self._upsert, DIM_CUSTOMER, dim_rows, rows[CUSTOMERS], few[CUSTOMERS], customers.select("customer_id"))
            fact = pool.submit(self._prepare, facts, FACT_ORDER, fact_rows, rows[ORDERS], few[ORDERS], orders.select("order_id"))
            staged = pool.submit(self._refresh_staging, k, {CUSTOMERS: customers, ORDERS: orders, ITEMS: items})
            staged.result()
            res = dim.result()
        self._stop(k, "staging", stop_at)
        rec.dim_rows = res.submitted
        rec.changes["dim_customer"] = [res.inserted, res.updated, res.unchanged]
        self._stop(k, "dim_customer", stop_at)

        named = orders.where("customer_id IS NOT NULL").select("customer_id")
        known = self.store.matching(DIM_CUSTOMER, named, few[ORDERS], columns=["customer_id"])
        unknown = named.join(known, "customer_id", "left_anti").count()
        res = fact.result()
        rec.fact_order_rows = res.submitted
        if unknown:
            facts.discard()
            rec.outcome, rec.first_failure = "fact_order_failed", _unknown_customers(unknown)
            return self._finish(rec)
        facts.row_counts[FACT_ORDER.name] = stored_orders + res.inserted
        self._close(facts, res)
        rec.changes["fact_order"] = [res.inserted, res.updated, res.unchanged]
        self._stop(k, "fact_order", stop_at)

        # Lines and mart both read the stored order fact and nothing else the other writes.
        parents = self.store.matching(FACT_ORDER, items.select("order_id"), few[ITEMS], columns=["order_id"])
        kept = W.align(items.join(parents, "order_id", "left_semi"), FACT_ORDER_ITEM)
        with ThreadPoolExecutor(max_workers=2) as pool:
            lines = pool.submit(self._upsert, FACT_ORDER_ITEM, kept, rows[ITEMS], few[ITEMS], items.select("order_id", "order_item_id"))
            marts = pool.submit(self._upsert_mart, since, orders, rows)
            res, mres = lines.result(), marts.result()
        rec.fact_order_item_rows = res.submitted
        # A staged file stages all its rows, so the lines not kept are the orphans.
        rec.orphan_items = self.staging.file_rows.get((k, ITEMS), 0) - res.submitted
        rec.changes["fact_order_item"] = [res.inserted, res.updated, res.unchanged]
        self._stop(k, "fact_order_item", stop_at)

        checks = self._check_mart()
        rec.final_orders_rows = checks["rows"]
        # The run submits every stored order to the mart; those it need not look at are unchanged.
        rec.changes["final_orders"] = [mres.inserted, mres.updated, checks["rows"] - mres.inserted - mres.updated]
        self._stop(k, "final_orders", stop_at)
        failed = [f"final_orders: {rule} ({checks[rule]})" for _, rule in Q.MART_RULES if checks[rule] > 0]
        rec.validation_passed, rec.first_failure = not failed, failed[0] if failed else None
        self._stop(k, "validate", stop_at)
        return self._finish(rec)

    # ------------------------------------------------------------ steps

    def _upsert_mart(self, since: list[int], orders: DataFrame, file_rows: dict[str, int]) -> U.UpsertResult:
        """Upsert the mart rows that changed since the last mart upsert.

        The mart holds every column of facts and dimension, so these are the
        rows of orders and customers that changed since then. Where the tables
        were changed by other means in between, the rows of this run's orders
        and of customers upserted since, also by runs that stopped at the key
        check, are compared with the stored ones.
        """
        writes, stored = self.store.transaction(), self.store.row_count(FINAL_ORDERS)
        sources = {s.name: self.store.newest_version(s) for s in (DIM_CUSTOMER, FACT_ORDER)}
        noted = self.store.records(MART).get("current")
        if self.store.is_empty(FINAL_ORDERS):
            rows = W.mart_rows(self.table(FACT_ORDER), self.table(DIM_CUSTOMER))
            res = U.upsert(writes, FINAL_ORDERS, rows)
        elif noted and noted[FINAL_ORDERS.name] == self.store.newest_version(FINAL_ORDERS) and (changed := self._changed_mart_rows(noted, file_rows)):
            res = U.UpsertResult()
            if any(noted[name] != version for name, version in sources.items()):
                counts = Observation()
                writes.write(FINAL_ORDERS, changed[0].observe(counts, F.count(F.lit(1)).alias("rows")))
                # Every stored order has one mart row.
                inserted = self.store.row_count(FACT_ORDER) - stored
                res = U.UpsertResult(inserted, counts.get["rows"] - inserted)
        else:
            upserted = self.staging.staged(CUSTOMERS, require_all_files=True).where(F.col("export_id").isin(since)).select("customer_id")
            customers = upserted.unionByName(orders.select("customer_id"))
            few = file_rows[CUSTOMERS] + file_rows[ORDERS] <= FEW_KEYS
            theirs = cut_to(self.store.ever(FACT_ORDER), upserted, ["customer_id"], few).select("order_id")
            touched = orders.select("order_id").unionByName(theirs)
            # A customer can have any number of orders, so these are counted.
            few_orders = file_rows[ORDERS] + theirs.count() <= FEW_KEYS
            # An order that has since gone to a customer not upserted is left out again.
            facts = cut_to(self.store.matching(FACT_ORDER, touched, few_orders), customers, ["customer_id"], few)
            rows = W.mart_rows(facts, self.store.matching(DIM_CUSTOMER, customers, few))
            res = U.upsert(writes, FINAL_ORDERS, rows, few_orders, touched)
        writes.row_counts[FINAL_ORDERS.name] = stored + res.inserted
        self._close(writes, res)
        self.store.record(MART, "current", sources | {FINAL_ORDERS.name: self.store.newest_version(FINAL_ORDERS)})
        return res

    def _changed_mart_rows(self, noted: dict[str, int], file_rows: dict[str, int]) -> list[DataFrame]:
        """The mart rows of orders and customers that changed since the noted versions; none if these cannot tell."""
        few = {f: file_rows[f] <= FEW_KEYS for f in (CUSTOMERS, ORDERS)}
        customers = self.store.changed_since(DIM_CUSTOMER, noted[DIM_CUSTOMER.name], few[CUSTOMERS])
        orders = self.store.changed_since(FACT_ORDER, noted[FACT_ORDER.name], few[ORDERS])
        if customers is None or orders is None:
            return []
        facts, theirs = self.store.read_in_place(FACT_ORDER, FEW_KEYS), F.broadcast(customers)
        if file_rows[CUSTOMERS] > FEW_CUSTOMERS:
            facts, theirs = cut_to(facts, customers, ["customer_id"], few[CUSTOMERS]), customers
        others = orders.join(customers.select("customer_id"), "customer_id", "left_anti")
        known = self.store.matching(DIM_CUSTOMER, others.select("customer_id"), few[ORDERS])
        return [W.mart_rows(facts, theirs, "inner").unionByName(W.mart_rows(others, known))]

    def _check_mart(self) -> dict[str, int]:
        """Rows of the stored mart and how many break each rule; only keys that ever broke one are looked at."""
        rows = self.store.row_count(FINAL_ORDERS)
        suspects = self.store.ever(FINAL_ORDERS).where(Q.BROKEN_ROW).select("order_id")
        found = suspects.count()
        broken = Q.mart_check_counts(self.store.matching(FINAL_ORDERS, suspects, found <= FEW_KEYS)).first().asDict() if found else {}
        return {rule: broken.get(rule, 0) for _, rule in Q.MART_RULES} | {"rows": rows, "not_empty": int(rows == 0)}

    def _staged(self, feed: str, k: int, staging: Staging | None = None) -> DataFrame:
        return (staging or self.staging).staged(feed, require_all_files=True).where(F.col("export_id") == F.lit(k))

    def _refresh_staging(self, k: int, staged: dict[str, DataFrame]) -> None:
        """Full refresh of the staging tables, unless they already hold this export's files as they landed."""
        if self.store.records(STAGED).get("current") != self._landed(k):
            with self.store.transaction() as writes:
                for feed, df in staged.items():
                    writes.write(STAGING_TABLES[feed], df, "full")
            self.store.record(STAGED, "current", self._landed(k))

    def _landed(self, k: int) -> dict:
        return {"export_id": k, "files": sorted(self.files[k])}

    def _prepare(self, writes: Transaction, spec: TableSpec, source: DataFrame, rows: int, few: bool, keys: DataFrame) -> U.UpsertResult:
        """Write an upsert that is yet to take effect; none for a file without rows."""
        return U.upsert(writes, spec, source, few, keys) if rows else U.UpsertResult()

    def _close(self, writes: Transaction, res: U.UpsertResult) -> None:
        """Let an upsert take effect if it changes anything."""
        if res.changed:
            writes.commit()
        else:
            writes.discard()

    def _upsert(self, spec: TableSpec, source: DataFrame, rows: int, few: bool, keys: DataFrame) -> U.UpsertResult:
        writes = self.store.transaction()
        res = self._prepare(writes, spec, source, rows, few, keys)
        self._close(writes, res)
        return res

    def _finish(self, rec: RunRecord) -> RunRecord:
        rec.files = sorted(self.files.get(rec.export_id, []))
        self.log.append(rec)
        self.store.record(PROGRESS, f"export-{rec.export_id:06d}", rec.as_dict())
        return rec

    # ------------------------------------------------------------ reports

    def run_log(self) -> list[RunRecord]:
        """Every recorded run of an export not withdrawn, in export order (the durable record, not just this session)."""
        records = [RunRecord(**r) for r in self.store.records(PROGRESS).values()]
        return sorted((r for r in records if r.export_id not in self.withdrawn), key=lambda r: r.export_id)


def mart_is_current(store: TableStore) -> bool:
    """Whether neither the mart nor the tables it is made from changed since a run last brought it up to date."""
    noted = store.records(MART).get("current")
    return noted is not None and all(noted[s.name] == store.newest_version(s) for s in (DIM_CUSTOMER, FACT_ORDER, FINAL_ORDERS))


def _unknown_customers(orders: int) -> str:
    return f"fact_order: unknown_customer ({orders})"


def failures(records: list[RunRecord]) -> list[str]:
    """One line for each run that failed or left a broken mart: export, file or table, rule and rows."""
    return [f"export {r.export_id}: {r.first_failure}" for r in records if r.first_failure]


RUN_REPORT_SCHEMA = (
    "export_id bigint, outcome string, dim_rows bigint, fact_order_rows bigint, "
    "fact_order_item_rows bigint, orphan_items bigint, final_orders_rows bigint, validation_passed boolean"
)
CHANGE_SCHEMA = "export_id bigint, table_name string, inserted bigint, updated bigint, unchanged bigint"


def run_report_frame(spark: SparkSession, records: list[RunRecord]) -> DataFrame:
    """The run log as a DataFrame: one line per export."""
    rows = [
        (
            r.export_id,
            r.outcome,
            r.dim_rows,
            r.fact_order_rows,
            r.fact_order_item_rows,
            r.orphan_items,
            r.final_orders_rows,
            r.validation_passed,
        )
        for r in records
    ]
    return spark.createDataFrame(rows, RUN_REPORT_SCHEMA)


def change_counts_frame(spark: SparkSession, records: list[RunRecord]) -> DataFrame:
    """Per run and table: keys inserted, updated and left unchanged by each non-empty upsert."""
    rows = []
    for r in records:
        for table, (ins, upd, same) in r.changes.items():
            if ins + upd + same > 0:
                rows.append((r.export_id, table, ins, upd, same))
    return spark.createDataFrame(rows, CHANGE_SCHEMA)
