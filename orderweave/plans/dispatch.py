"""Shipment dispatch: ship unsent valid orders and keep both tables in step.

One run, per tenant: read pending rows (status 'N' and no shipment) in
order-id order, at most 50 chunks of 100; skip rows with a blank key or
address (they stay pending and return next run); give every accepted row a
shipment id that continues the tenant's greatest stored shipment id; append
the shipments; derive the order table with those orders marked 'Y'.  All
tenants are dispatched by one set of Spark jobs; there is no per-chunk loop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from orderweave.operators import numbering, results, shipments
from orderweave.operators.history import history_of_dispatch
from orderweave.session import scratch_path
from orderweave.sources.order_days import read_days, set_status, store_by_day
from orderweave.sources.run_tables import one_run, read_runs, runs_before, stored_schema, write_run
from orderweave.sources.tables import SCHEMAS, Tables

REFERENCE_TIME = "2026-04-01 00:00:00"  # age of stuck orders is measured up to this instant
RUN_CAP_ROWS = shipments.CHUNK_SIZE * shipments.MAX_CHUNKS


class Dispatch:
    """One dispatch run over an order table and a shipment table."""

    def __init__(
        self,
        order_tb: DataFrame,
        shipment_tb: DataFrame,
        size: int = shipments.CHUNK_SIZE,
        max_chunks: int | None = shipments.MAX_CHUNKS,
    ):
        self.order_tb = order_tb
        self.shipment_tb = shipment_tb
        self.size = size
        self.max_chunks = max_chunks

    @classmethod
    def from_tables(cls, spark: SparkSession, base: str, **kw) -> Dispatch:
        t = Tables(spark, base)
        return cls(t.order_tb, t.shipment_tb, **kw)

    @cached_property
    def pending(self) -> DataFrame:
        return shipments.pending_rows(self.order_tb, self.shipment_tb)

    @cached_property
    def screened(self) -> DataFrame:
        return shipments.screen_pending(self.pending)

    @cached_property
    def read(self) -> DataFrame:
        """The rows this run reads: screened, with place and chunk, within the cap."""
        return shipments.assign_chunks(self.screened, self.size, self.max_chunks)

    def store_read(self, spark: SparkSession, path: str, run_id: str) -> None:
        """Write the rows this run reads once as run ``run_id`` of the table at ``path``; all later steps start there."""
        self.read = one_run(spark, path, run_id, write_run(self.read, path, run_id))

    @cached_property
    def counters(self) -> DataFrame:
        return numbering.counters_for(self.read, self.shipment_tb, "shipment_id")

    @cached_property
    def shipments(self) -> DataFrame:
        return shipments.number_shipments(self.read, self.counters)

    def results(self, tenants: DataFrame) -> DataFrame:
        """One outcome per tenant of ``tenants`` for this run."""
        read = self.read
        skips = read.where(F.col("outcome") != shipments.ACCEPTED).select(
            "tenant_key", F.col("outcome").alias("reason")
        )
        detail = results.skip_detail(skips, "tenant_key")
        chunks = read.groupBy("tenant_key").agg(F.max("chunk_no").alias("chunks"))
        made = read.where(F.col("outcome") == shipments.ACCEPTED).groupBy("tenant_key").agg(
            F.count(F.lit(1)).alias("processed")
        )
        counters = numbering.counters_for(tenants, self.shipment_tb, "shipment_id").select(
            "tenant_key", F.col("error_code").alias("_err")
        )
        joined = (
            tenants.select("tenant_key")
            .join(detail, "tenant_key", "left")
            .join(chunks, "tenant_key", "left")
            .join(made, "tenant_key", "left")
            .join(counters, "tenant_key", "left")
        )
        skipped = F.coalesce("skipped", F.lit(0)).cast("bigint")
        failed = F.col("_err").isNotNull()
        return joined.select(
            "tenant_key",
            F.when(failed, F.lit(results.FAIL))
            .when(skipped > 0, F.lit(results.PARTIAL))
            .otherwise(F.lit(results.SUCCESS))
            .alias("result"),
            F.when(failed, F.lit(0)).otherwise(F.coalesce("processed", F.lit(0))).cast("bigint").alias("processed"),
            skipped.alias("skipped"),
            F.coalesce("skip_detail", results.empty_detail()).alias("skip_detail"),
            F.coalesce("chunks", F.lit(0)).cast("int").alias("chunks"),
            F.col("_err").alias("error_code"),
        )


class InterruptedDispatch(Dispatch):
    """A run that commits its chunks in order, each whole, until the shipment table refuses one.

    ``refused`` takes the numbered shipments and returns those the table does
    not accept, with an ``error_code``.  A tenant's run ends at its first chunk
    that holds one of them, or at its first chunk that needs an id when the
    tenant's counter is unusable.  What was committed before stays; the orders
    of the failed chunk and after it stay pending for the next run.
    """

    def __init__(self, order_tb: DataFrame, shipment_tb: DataFrame, refused: Callable[[DataFrame], DataFrame], **kw):
        super().__init__(order_tb, shipment_tb, **kw)
        self.refused = refused

    @cached_property
    def planned(self) -> DataFrame:
        """The shipments the run would make if every chunk were accepted."""
        return shipments.number_shipments(self.read, self.counters)

    @cached_property
    def run_ends(self) -> DataFrame:
        """tenant_key, failed_chunk and error_code of the tenants whose run ended early.

        The smallest failing chunk follows from one aggregate, so no chunk
        waits for another.
        """
        blocked = self.counters.where(F.col("error_code").isNotNull()).select("tenant_key", "error_code")
        accepted = self.read.where(F.col("outcome") == shipments.ACCEPTED)
        without_id = accepted.join(blocked, "tenant_key").select("tenant_key", "chunk_no", "error_code")
        refused = self.refused(self.planned).select("tenant_key", "chunk_no", "error_code")
        first = F.min(F.struct("chunk_no", "error_code")).alias("first")
        ends = without_id.unionByName(refused).groupBy("tenant_key").agg(first)
        return ends.select("tenant_key", F.col("first.chunk_no").alias("failed_chunk"), "first.error_code")

    def _upto_end(self, rows: DataFrame, failed_chunk_too: bool) -> DataFrame:
        last = F.col("failed_chunk")
        inside = F.col("chunk_no") <= last if failed_chunk_too else F.col("chunk_no") < last
        ends = self.run_ends.select("tenant_key", "failed_chunk")
        return rows.join(ends, "tenant_key", "left").where(last.isNull() | inside).select(*rows.columns)

    @cached_property
    def shipments(self) -> DataFrame:
        """The shipments of the committed chunks."""
        return self._upto_end(self.planned, failed_chunk_too=False)

    @cached_property
    def rows_read(self) -> DataFrame:
        """The rows of the committed chunks and of the failed one."""
        return self._upto_end(self.read, failed_chunk_too=True)

    def results(self, tenants: DataFrame) -> DataFrame:
        """One outcome per tenant: FAIL if nothing was committed before the failure, PARTIAL if something was.

        Unlike a failed intake, skipped rows stay counted, those of the failed
        chunk included.  ``unsent`` counts the pending rows that did not ship.
        """
        read = self.rows_read
        skips = read.where(F.col("outcome") != shipments.ACCEPTED).select("tenant_key", F.col("outcome").alias("reason"))
        committed = F.col("failed_chunk").isNull() | (F.col("chunk_no") < F.col("failed_chunk"))
        per_tenant = read.join(self.run_ends, "tenant_key", "left").groupBy("tenant_key").agg(
            F.count(F.when(committed & (F.col("outcome") == shipments.ACCEPTED), 1)).alias("processed"),
            F.max("chunk_no").alias("chunks"),
        )
        pending = self.pending.groupBy("tenant_key").agg(F.count(F.lit(1)).alias("pending"))
        joined = tenants.select("tenant_key")
        for part in (results.skip_detail(skips, "tenant_key"), per_tenant, pending, self.run_ends):
            joined = joined.join(part, "tenant_key", "left")
        processed, skipped, waiting = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("processed", "skipped", "pending"))
        failed = F.col("error_code").isNotNull()
        return joined.select(
            "tenant_key",
            F.when(failed & (processed == 0), results.FAIL)
            .when(failed | (skipped > 0), results.PARTIAL)
            .otherwise(results.SUCCESS)
            .alias("result"),
            processed.alias("processed"),
            skipped.alias("skipped"),
            F.coalesce("skip_detail", results.empty_detail()).alias("skip_detail"),
            F.coalesce("chunks", F.lit(0)).cast("int").alias("chunks"),
            "error_code",
            "failed_chunk",
            (waiting - processed).alias("unsent"),
        )


# -- jobs over a folder of tables ------------------------------------------------------


def scan_pending(spark: SparkSession, base: str) -> DataFrame:
    """Each tenant's unsent orders with only the three columns a carrier needs."""
    return Dispatch.from_tables(spark, base).pending


def screen_pending(spark: SparkSession, base: str) -> DataFrame:
    """Pending orders screened: missing keys, missing addresses, or accepted."""
    return Dispatch.from_tables(spark, base).screened.select("tenant_key", "order_id", "outcome")


def assign_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Chunks of 100 pending rows in key order per tenant, capped at 50 chunks."""
    return Dispatch.from_tables(spark, base).read.select("tenant_key", "order_id", "place", "chunk_no")


def busiest_tenant(order_tb: DataFrame):
    """Scalar subquery: the tenant with the most order rows (ties to the smallest key)."""
    return (
        order_tb.groupBy("tenant_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "tenant_key")
        .limit(1)
        .select("tenant_key")
        .scalar()
    )


def pending_page(spark: SparkSession, base: str) -> DataFrame:
    """The page after a cursor: for the busiest tenant, the 100 pending rows above its 50th order id."""
    d = Dispatch.from_tables(spark, base)
    tenant_pending = d.pending.where(F.col("tenant_key") == busiest_tenant(d.order_tb))
    first50 = tenant_pending.orderBy("order_id").limit(50)
    after = first50.select(F.max("order_id")).scalar()
    return shipments.pending_page(tenant_pending, after).select("order_id", "item_id", "address")


def mark_sent(spark: SparkSession, base: str) -> DataFrame:
    """The order table after dispatch: 'Y' for every order with a shipment."""
    t = Tables(spark, base)
    return shipments.mark_sent(t.order_tb, t.shipment_tb)


def dispatch_shipments(spark: SparkSession, base: str) -> DataFrame:
    """The shipments one dispatch run makes, with their chunk numbers."""
    return Dispatch.from_tables(spark, base).shipments


def dispatch_results(spark: SparkSession, base: str) -> DataFrame:
    """One dispatch outcome per tenant: processed, skipped by reason, chunks read."""
    t = Tables(spark, base)
    return Dispatch(t.order_tb, t.shipment_tb).results(t.tenants)


def stuck_orders(spark: SparkSession, base: str) -> DataFrame:
    """Pending orders that can never ship as they are, with their age in days."""
    t = Tables(spark, base)
    pending = shipments.pending_rows(t.order_tb, t.shipment_tb, extra=("create_time",))
    stuck = shipments.screen_pending(pending).where(F.col("outcome") != shipments.ACCEPTED)
    age = F.timestamp_diff("DAY", F.col("create_time"), F.lit(REFERENCE_TIME).cast("timestamp_ntz"))
    return stuck.select("tenant_key", "order_id", "outcome", "create_time", age.cast("int").alias("age_days"))


def tenant_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant: pending, accepted and blocked orders, the oldest waiting one, runs needed."""
    t = Tables(spark, base)
    pending = shipments.pending_rows(t.order_tb, t.shipment_tb, extra=("create_time",))
    s = shipments.screen_pending(pending)
    return s.groupBy("tenant_key").agg(
        F.count(F.lit(1)).alias("pending"),
        F.count(F.when(F.col("outcome") == shipments.ACCEPTED, 1)).alias("accepted"),
        F.count(F.when(F.col("outcome") == shipments.MISSING_ORDER_KEY, 1)).alias("missing_key"),
        F.count(F.when(F.col("outcome") == shipments.MISSING_SHIPPING_ADDRESS, 1)).alias("missing_address"),
        F.min(F.when(F.col("outcome") == shipments.ACCEPTED, F.col("create_time"))).alias("oldest_pending"),
        F.ceil(F.count(F.lit(1)) / F.lit(RUN_CAP_ROWS)).cast("bigint").alias("runs_needed"),
    )


def reconcile_shipments(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose status disagrees with the shipments, double shipments, changed shipments."""
    t = Tables(spark, base)
    return shipments.reconcile_shipments(t.order_tb, t.shipment_tb)


SCHEDULE_ANCHOR = "2000-01-01 00:00:00"  # ticks of the dispatch timer are counted from this instant


def _timer_tick(ts, anchor, period: int):
    """Seconds from ``anchor`` to the first timer run at or after ``ts``."""
    return F.ceil(F.timestamp_diff("SECOND", anchor, ts) / F.lit(period)).cast("bigint") * period


def scheduled_runs(
    order_tb: DataFrame, shipment_tb: DataFrame, every_minutes: int = 5, cap: int = RUN_CAP_ROWS
) -> DataFrame:
    """Replay the dispatch timer over the order table as if every order arrived unsent.

    An order is first read by the first timer run at or after its create_time.
    Skipped orders stay pending forever, and as the oldest rows they take
    places under each run's cap first; accepted orders wait in arrival (id)
    order for the places left, ``room = max(cap - skipped so far, 0)`` per run.

    One row per tenant and run at which orders arrived; the row covers that
    run and the quiet runs after it, up to the next arrival (or, for the last
    one, until its backlog drains).  Over such an interval the accepted
    backlog follows the queue recursion ``B = max(0, B_before + arrived -
    runs * room)``, whose closed form ``B_i = S_i - min(0, S_1..S_i)`` (``S``
    the running sum of arrived minus capacity) is two running windows per
    tenant, so no run is stepped through one by one.

    ``actual_shipped`` counts the stored shipments whose create_date falls in
    the interval, for comparison with the replay.

    Columns: run_at, tenant_key, runs, arrived, shipped, backlog, skipped,
    missing_key, missing_address, actual_shipped.
    """
    anchor = F.lit(SCHEDULE_ANCHOR).cast("timestamp_ntz")
    period = every_minutes * 60
    screened = shipments.screen_pending(
        order_tb.dropDuplicates(["order_id", "tenant_key"])
        .where(F.col("create_time").isNotNull())
        .select("tenant_key", "order_id", "item_id", "address", "create_time")
    ).withColumn("_tick", _timer_tick(F.col("create_time"), anchor, period))
    per_run = screened.groupBy("tenant_key", "_tick").agg(
        F.count(F.when(F.col("outcome") == shipments.ACCEPTED, 1)).alias("arrived"),
        F.count(F.when(F.col("outcome") == shipments.MISSING_ORDER_KEY, 1)).alias("_new_key"),
        F.count(F.when(F.col("outcome") == shipments.MISSING_SHIPPING_ADDRESS, 1)).alias("_new_addr"),
    )
    # one row per tenant and arrival run: at most one per timer tick of the period, per tenant
    by_run = Window.partitionBy("tenant_key").orderBy("_tick")
    upto = by_run.rowsBetween(Window.unboundedPreceding, 0)
    staged = per_run.select(
        "*",
        F.sum("_new_key").over(upto).alias("missing_key"),
        F.sum("_new_addr").over(upto).alias("missing_address"),
        F.lead("_tick").over(by_run).alias("_next"),
    ).withColumn("_room", F.greatest(F.lit(cap) - F.col("missing_key") - F.col("missing_address"), F.lit(0)))
    gap = (F.col("_next") - F.col("_tick")) / F.lit(period)
    # the last interval never ends; its capacity only matters through the backlog before it
    staged = staged.withColumn("_x", F.col("arrived") - F.coalesce(gap * F.col("_room"), F.lit(0)))
    queued = staged.select(
        "*",
        F.sum("_x").over(upto).alias("_s"),
        F.least(F.lit(0), F.min(F.sum("_x").over(upto)).over(upto)).alias("_low"),
    )
    queued = queued.withColumn("_b_end", F.col("_s") - F.col("_low"))
    queued = queued.withColumn("_b_before", F.coalesce(F.lag("_b_end").over(by_run), F.lit(0)))
    last = F.col("_next").isNull()
    waiting = F.col("_b_before") + F.col("arrived")
    backlog = F.when(last, F.when(F.col("_room") > 0, F.lit(0)).otherwise(waiting)).otherwise(F.col("_b_end"))
    runs = F.when(
        last, F.when(F.col("_room") > 0, F.greatest(F.ceil(waiting / F.col("_room")), F.lit(1))).otherwise(F.lit(1))
    ).otherwise(gap)
    intervals = queued.select(
        "tenant_key",
        "_tick",
        "_next",
        runs.cast("bigint").alias("runs"),
        F.col("arrived").cast("bigint").alias("arrived"),
        (waiting - backlog).cast("bigint").alias("shipped"),
        backlog.cast("bigint").alias("backlog"),
        (F.col("missing_key") + F.col("missing_address")).cast("bigint").alias("skipped"),
        F.col("missing_key").cast("bigint").alias("missing_key"),
        F.col("missing_address").cast("bigint").alias("missing_address"),
    )
    actual = (
        shipment_tb.where(F.col("create_date").isNotNull())
        .groupBy("tenant_key", _timer_tick(F.col("create_date"), anchor, period).alias("_at"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # each tick of stored shipments belongs to the latest arrival run at or before it
    marks = intervals.select("tenant_key", F.col("_tick").alias("_at"), F.lit(None).cast("bigint").alias("_n"),
                             F.col("_tick").alias("_start"))
    ticks = marks.unionByName(actual.withColumn("_start", F.lit(None).cast("bigint")))
    owner = Window.partitionBy("tenant_key").orderBy("_at", F.col("_start").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    assigned = ticks.withColumn("_start", F.last("_start", ignorenulls=True).over(owner)).where(
        F.col("_n").isNotNull() & F.col("_start").isNotNull()
    )
    per_interval = assigned.groupBy("tenant_key", F.col("_start").alias("_tick")).agg(
        F.sum("_n").cast("bigint").alias("actual_shipped")
    )
    joined = intervals.join(per_interval, ["tenant_key", "_tick"], "left")
    return joined.select(
        F.timestamp_add("SECOND", F.col("_tick"), anchor).alias("run_at"),
        "tenant_key",
        "runs",
        "arrived",
        "shipped",
        "backlog",
        "skipped",
        "missing_key",
        "missing_address",
        F.coalesce("actual_shipped", F.lit(0)).cast("bigint").alias("actual_shipped"),
    )


def scheduled_dispatch_runs(spark: SparkSession, base: str) -> DataFrame:
    """Per five-minute dispatch run and tenant: what was shipped and skipped over the whole period."""
    t = Tables(spark, base)
    return scheduled_runs(t.order_tb, t.shipment_tb)


# -- writing a run ---------------------------------------------------------------------

ORDER_VERSION_SCHEMA = StructType([*SCHEMAS["order_tb"].fields, StructField("version", IntegerType())])
SHIPMENT_COLUMNS = ["shipment_id", "tenant_key", "order_id", "item_id", "address", "chunk_no", "create_date"]


def deliver_dispatch(
    spark: SparkSession,
    order_tb: DataFrame,
    shipment_tb: DataFrame,
    tenants: DataFrame,
    out_dir: str,
    run_id: str,
    write_time,
    size: int = shipments.CHUNK_SIZE,
    max_chunks: int | None = shipments.MAX_CHUNKS,
    refused: Callable[[DataFrame], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Run dispatch once and write it under ``out_dir`` as run ``run_id``; return the written tables.

    The shipments earlier runs wrote under ``out_dir`` count as shipped, and
    their ids as issued, so a next run ships none of them again and continues
    the numbering; a repeated run id replaces its own partition.  Tables:
    ``read`` (the pending rows of this run, screened), ``shipments`` (with
    ``create_date`` = ``write_time``), ``sent`` (the order keys marked Y),
    ``results`` (one row per tenant) and ``history`` (partitioned by day, then
    run).  The order table itself is not rewritten
    here: its status follows from the shipments (see ``write_order_version``).

    ``refused`` names shipments the target does not take (see
    ``InterruptedDispatch``); only the chunks before them are written, and
    ``results`` also tells the failed chunk and what is left unsent.
    """
    earlier = runs_before(spark, f"{out_dir}/shipments", run_id, _stored_shipments())
    shipped = shipment_tb.select("shipment_id", "tenant_key", "order_id")
    if earlier is not None:
        shipped = shipped.unionByName(earlier.select("shipment_id", "tenant_key", "order_id"))
    if refused is None:
        run = Dispatch(order_tb, shipped, size, max_chunks)
    else:
        run = InterruptedDispatch(order_tb, shipped, refused, size=size, max_chunks=max_chunks)
    run.store_read(spark, f"{out_dir}/read", run_id)
    if refused is not None:
        # decided once: the shipments, the results and the history must agree on where a run ended
        path = f"{out_dir}/run_ends"
        run.run_ends = one_run(spark, path, run_id, write_run(run.run_ends, path, run_id))
    made = run.shipments.withColumn("create_date", F.lit(write_time).cast("timestamp_ntz"))
    path = f"{out_dir}/shipments"
    stored = one_run(spark, path, run_id, write_run(made.select(*SHIPMENT_COLUMNS), path, run_id))
    write_run(stored.select("order_id", "tenant_key", F.lit("Y").alias("status")), f"{out_dir}/sent", run_id)
    results = run.results(tenants)
    res_path = f"{out_dir}/results"
    stored_results = one_run(spark, res_path, run_id, write_run(results, res_path, run_id))
    hist = history_of_dispatch(run.read if refused is None else run.rows_read, stored_results, run_id).withColumn(
        "day", F.to_date(F.lit(write_time).cast("timestamp_ntz"))
    )
    write_run(hist, f"{out_dir}/history", run_id, partition_by=("day",))
    return {"shipments": stored, "results": stored_results}


def misjudged_orders(order_tb: DataFrame, shipment_tb: DataFrame) -> DataFrame:
    """Orders whose status contradicts the shipment table: tenant_key, order_id, create_time, status and ``action``.

    CLOSE: the order has a shipment but is not marked sent.  REOPEN: it is
    marked sent but has none, so no dispatch would ever read it.
    """
    shipped = shipment_tb.select("order_id", "tenant_key", F.lit(True).alias("_shipped")).distinct()
    sent = F.coalesce(F.col("status") == "Y", F.lit(False))
    has_shipment = F.col("_shipped").isNotNull()
    action = F.when(has_shipment & ~sent, "CLOSE").when(~has_shipment & sent, "REOPEN")
    orders = order_tb.select("order_id", "tenant_key", "create_time", "status")
    judged = orders.join(shipped, ["order_id", "tenant_key"], "left").withColumn("action", action)
    return judged.where("action is not null").drop("_shipped")


def repair_dispatch(
    spark: SparkSession,
    orders_path: str,
    shipment_tb: DataFrame,
    tenants: DataFrame,
    out_dir: str,
    run_id: str,
    write_time,
) -> DataFrame:
    """Bring order statuses back into agreement with the shipments, then ship what was never shipped.

    ``orders_path`` is an order table stored by day (``orderweave.sources.order_days``).
    The reopened orders and all others that wait are dispatched in one run
    without a cap.  Shipments are written before statuses, so a failure in
    between leaves no order marked sent without a shipment; only days with a
    changed order are rewritten.  Returns one row per closed or reopened order:
    tenant_key, order_id, action, its status after the run, and the shipment the
    run made for it.
    """
    order_tb = read_days(spark, orders_path)
    shipped = shipped_so_far(spark, shipment_tb, out_dir)
    path = f"{out_dir}/repairs"
    wrong = misjudged_orders(order_tb, shipped)
    wrong = one_run(spark, path, run_id, write_run(wrong, path, run_id))
    # an order with a shipment is never pending, so every other order marked sent is one to reopen
    reopened = order_tb.withColumn("status", F.when(F.col("status") == "Y", "N").otherwise(F.col("status")))
    written = deliver_dispatch(spark, reopened, shipment_tb, tenants, out_dir, run_id, write_time, max_chunks=None)

    made = written["shipments"].select("order_id", "tenant_key", "shipment_id")
    times = order_tb.select("order_id", "tenant_key", "create_time")
    sent = made.join(times, ["order_id", "tenant_key"]).select(*times.columns, "shipment_id", F.lit("Y").alias("status"))
    outcome = wrong.drop("status").join(made, ["order_id", "tenant_key"], "left").withColumn(
        "status", F.when((F.col("action") == "CLOSE") | F.col("shipment_id").isNotNull(), "Y").otherwise("N")
    )
    path = f"{out_dir}/repaired"
    outcome = one_run(spark, path, run_id, write_run(outcome, path, run_id))
    changes = outcome.select(*times.columns, "status").unionByName(sent.select(*times.columns, "status")).distinct()
    set_status(spark, orders_path, changes)
    return outcome.select("tenant_key", "order_id", "action", "status", "shipment_id")


def repaired_dispatch(spark: SparkSession, base: str) -> DataFrame:
    """Repair a copy of the order table; one row per order whose status was wrong."""
    t = Tables(spark, base)
    out = scratch_path(spark, "repaired-dispatch")
    store_by_day(t.order_tb, f"{out}/orders")
    when = dt.datetime.fromisoformat(REFERENCE_TIME)
    return repair_dispatch(spark, f"{out}/orders", t.shipment_tb, t.tenants, f"{out}/runs", "run-1", when)


def _stored_shipments() -> StructType:
    fields = [StructField(c, StringType()) for c in SHIPMENT_COLUMNS[:5]]
    return stored_schema(
        StructType([*fields, StructField("chunk_no", IntegerType()), StructField("create_date", TimestampNTZType())])
    )


def shipped_so_far(spark: SparkSession, shipment_tb: DataFrame, out_dir: str) -> DataFrame:
    """The stored shipment table plus every shipment the runs under ``out_dir`` wrote."""
    written = read_runs(spark, f"{out_dir}/shipments", _stored_shipments())
    base = shipment_tb.select("shipment_id", "tenant_key", "order_id", "item_id", "address", "create_date")
    if written is None:
        return base
    return base.unionByName(written.select(*base.columns))


def write_order_version(order_tb: DataFrame, shipment_tb: DataFrame, root: str, version: int) -> str:
    """Write the order table with status derived from the shipments as a new version folder.

    A version's files become visible only when its write job commits, so
    ``read_latest_version`` never sees half a version; older versions stay
    until removed.  Writing a version number twice is an error.
    """
    path = f"{root.rstrip('/')}/version={version:09d}"
    shipments.mark_sent(order_tb, shipment_tb).write.mode("errorifexists").parquet(path)
    return path


def read_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The order table of the highest committed version under ``root``."""
    versions = spark.read.schema(ORDER_VERSION_SCHEMA).parquet(root)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == latest).drop("version")
