"""Order intake: from received XML messages to numbered order rows and receipts.

Stages, in the order that decides a message's error code:

1. empty or white-space body (EAI-1003), bytes not valid EUC-KR (EAI-1004);
2. not well-formed XML once wrapped in one root, or holding a DTD (EAI-1003);
3. any structural rule violation (EAI-1001);
4. one user id on two or more headers that have items (EAI-1002);
5. a would-be receipt line with a null field, ``^``, CR or LF (EAI-1002), or a
   character the tenant's receipt charset lacks (EAI-3004), first bad row first;
6. an owner name unfit for file names (EAI-4005);
7. a malformed greatest stored order id (EAI-4002).

A message whose new ids the order table already holds is refused when it is
written (EAI-2002, see ``orderweave.plans.delivery``).

Messages that pass get their matched rows numbered per tenant in
(occurred_at, msg_id, header position, item position) order, continuing from
the greatest stored order id.  Records are parsed once and written to the checkpoint folder, since
every later stage reads them.

Partitioning: messages are hash-partitioned on ``msg_id`` once, when
duplicates are dropped, and the decoded texts and shredded records are
written once with that partitioning.  Every later per-message step (violation
numbering, header-item matching, skips, counts, result assembly) is a
window, aggregate or join keyed by ``msg_id`` (plus the user id), so it runs
on the co-located partitions without another shuffle of the records; the
session allows joins to reuse a partitioning on a subset of their keys for
this.  Tenant-level inputs (owner names, charsets, id counters) are
broadcast after their size is checked.  Numbering orders only the message
table (one row per message) across each tenant, by range, so a tenant with a
third of all messages is still spread over many tasks; the order rows are
numbered inside their message and never reshuffled for it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderweave.operators import intake as ops
from orderweave.operators import numbering, receipts, results, validation
from orderweave.operators.sizing import broadcast_if_small
from orderweave.session import checkpoint_dir, configure
from orderweave.sources.tables import Tables

ORDER_COLUMNS = ["msg_id", "item_seq", "order_id", "tenant_key", "user_id", "item_id", "name", "address",
                 "item_name", "price", "status"]


class Intake:
    """All stages of one intake run over a table of messages.

    ``messages`` has msg_id, tenant_key, occurred_at and payload; ``order_tb``
    is the order table numbering continues from; ``tenants`` gives owner
    names and receipt charsets.  ``counters`` (tenant_key, next_index) replaces
    the order table as the place where ids continue, for services that count
    elsewhere; a tenant it lacks starts at 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        messages: DataFrame,
        order_tb: DataFrame,
        tenants: DataFrame,
        counters: DataFrame | None = None,
    ):
        configure(spark)
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        self.spark = spark
        self.messages = messages
        self.order_tb = order_tb
        self.counters = counters
        self.tenants, self.tenants_small = broadcast_if_small(tenants)
        self.partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    @classmethod
    def from_tables(cls, spark: SparkSession, base: str) -> Intake:
        t = Tables(spark, base)
        return cls(spark, t.order_messages, t.order_tb, t.tenants)

    # -- parsing -----------------------------------------------------------------
    def _materialize(self, df: DataFrame, keep_partitioning: bool = True) -> DataFrame:
        """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

        Later stages read the copy, so the Python shredding and the checks
        run once however many outputs use them, a lost executor costs a
        re-read instead of a re-parse, and each output's plan stays small.

        With ``keep_partitioning`` the copy keeps the stage's hash
        partitioning on ``msg_id``, so later joins and windows on ``msg_id``
        (or ``msg_id`` and ``user_id``) run without shuffling the records.
        An adaptive plan reports no partitioning to its written copy, so such
        a stage is planned without adaptive execution; the stages after it
        are adaptive again.  The stage is kept cached while the checkpoint is
        written, so it runs once, not once for the eager count and again for
        the checkpoint files.
        """
        checkpoint_dir(self.spark)
        adaptive = self.spark.conf.get("spark.sql.adaptive.enabled")
        if keep_partitioning:
            self.spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            written = df.checkpoint(eager=True)
            df.unpersist()
        finally:
            self.spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        return written

    @cached_property
    def decoded(self) -> DataFrame:
        return self._materialize(ops.decode_messages(self.messages, partitions=self.partitions))

    @cached_property
    def shredded(self) -> DataFrame:
        # The Python step's output carries no known partitioning, so the records
        # are hash-partitioned on msg_id once here; the written copy keeps that
        # partitioning, and every later join and window on msg_id (or msg_id
        # and user_id) reuses it instead of shuffling the records again.
        records = ops.shred_messages(self.decoded).repartition(self.partitions, "msg_id")
        return self._materialize(records)

    @cached_property
    def records(self) -> DataFrame:
        return ops.records_of(self.shredded)

    @cached_property
    def headers(self) -> DataFrame:
        return ops.headers_of(self.records)

    @cached_property
    def items(self) -> DataFrame:
        return ops.items_of(self.records)

    @cached_property
    def parse_outcomes(self) -> DataFrame:
        return ops.parse_outcomes(self.shredded)

    # -- checks ------------------------------------------------------------------
    @cached_property
    def violations(self) -> DataFrame:
        return validation.order_violations(self.records)

    @cached_property
    def duplicates(self) -> DataFrame:
        return validation.duplicate_headers(self.headers, self.items)

    @cached_property
    def structure_checks(self) -> DataFrame:
        """msg_id of every shredded message and its error from parsing, rules or duplicate headers (null: sound).

        Written once, as one short row per message: every matching of headers
        and items starts from it and would repeat the checks of all records.
        """
        viol = self.violations.select("msg_id").distinct().withColumn("e_rules", F.lit(validation.VALIDATION))
        dup = self.duplicates.select("msg_id", F.lit(validation.MAPPING).alias("e_dup"))
        checked = self.parse_outcomes.join(viol, "msg_id", "left").join(dup, "msg_id", "left")
        return self._materialize(checked.select("msg_id", F.coalesce("parse_error", "e_rules", "e_dup").alias("e_structure")))

    @cached_property
    def structurally_sound(self) -> DataFrame:
        """msg_id of parsed messages with no violation and no duplicate header."""
        return self.structure_checks.where(F.col("e_structure").isNull()).select("msg_id")

    @cached_property
    def matched(self) -> DataFrame:
        """Matched rows of structurally sound messages, with tenant and receipt charset."""
        rows = validation.matched_rows(
            self.headers.join(self.structurally_sound, "msg_id", "left_semi"),
            self.items.join(self.structurally_sound, "msg_id", "left_semi"),
        )
        with_msg = rows.join(self.decoded.select("msg_id", "tenant_key", "occurred_at"), "msg_id")
        return with_msg.join(self.tenants.select("tenant_key", "receipt_charset"), "tenant_key", "left")

    @cached_property
    def receipt_checks(self) -> DataFrame:
        return validation.receipt_field_checks(self.matched)

    @cached_property
    def order_counters(self) -> DataFrame:
        counters = numbering.counters_for(self.tenants, self.order_tb, "order_id")
        if self.counters is not None:
            kept = self.counters.select("tenant_key", F.col("next_index").alias("_kept"))
            usable = F.when(F.col("error_code").isNull(), F.coalesce("_kept", F.lit(0).cast("bigint")))
            counters = counters.join(kept, "tenant_key", "left").withColumn("next_index", usable).drop("_kept")
        # one row per tenants row, so it is as small as the checked tenants table
        return F.broadcast(counters) if self.tenants_small else counters

    @cached_property
    def outcomes(self) -> DataFrame:
        """msg_id, tenant_key, occurred_at and the deciding error code (null: passed)."""
        d = self.decoded.select("msg_id", "tenant_key", "occurred_at", F.col("error_code").alias("e_decode"))
        rcpt = self.receipt_checks.select("msg_id", F.col("error_code").alias("e_receipt"))
        owner = self.tenants.select(
            "tenant_key", receipts.owner_problem(F.col("owner_name")).alias("_problem"), F.lit(True).alias("_known")
        )
        counters = self.order_counters.select("tenant_key", F.col("error_code").alias("e_counter"))
        joined = (
            d.join(self.structure_checks, "msg_id", "left")
            .join(rcpt, "msg_id", "left")
            .join(owner, "tenant_key", "left")
            .join(counters, "tenant_key", "left")
        )
        # a tenant missing from the tenants table has no owner name to name files with
        owner_error = F.when(
            F.col("_known").isNull() | F.col("_problem").isNotNull(), F.lit(receipts.FLOW_ERROR)
        )
        error = F.coalesce(
            "e_decode",
            "e_structure",
            "e_receipt",
            owner_error,
            F.when(F.col("e_counter") == numbering.ID_ISSUE, F.col("e_counter")),
        )
        outcomes = joined.select("msg_id", "tenant_key", "occurred_at", error.alias("error_code"))
        return self._materialize(outcomes, keep_partitioning=False)

    @cached_property
    def passed(self) -> DataFrame:
        return self.outcomes.where(F.col("error_code").isNull()).select("msg_id")

    # -- outputs -----------------------------------------------------------------
    @cached_property
    def skips(self) -> DataFrame:
        """Skipped records of messages that do not fail."""
        h = self.headers.join(self.passed, "msg_id", "left_semi")
        i = self.items.join(self.passed, "msg_id", "left_semi")
        return validation.order_skips(h, i)

    @cached_property
    def row_counts(self) -> DataFrame:
        """How many order rows each message that passes yields: msg_id, tenant_key, occurred_at, rows.

        Numbering and results both need them, so the records are matched for them once.
        """
        rows = self.matched.join(self.passed, "msg_id", "left_semi")
        counts = rows.groupBy("msg_id", "tenant_key", "occurred_at").agg(F.count(F.lit(1)).alias("rows"))
        return self._materialize(counts, keep_partitioning=False)

    @cached_property
    def id_blocks(self) -> DataFrame:
        """The ids each message that passes takes: msg_id, tenant_key, first_index, rows."""
        return numbering.id_blocks(self.row_counts, self.order_counters.select("tenant_key", "next_index"), ["occurred_at"])

    @cached_property
    def repeated_keys(self) -> DataFrame:
        """Messages with ids that the order table already holds: msg_id and the number of ``conflicts``."""
        self.id_blocks = self._materialize(self.id_blocks, keep_partitioning=False)  # also numbers the rows
        return self._materialize(numbering.repeated_ids(self.id_blocks, self.order_tb, "order_id"), keep_partitioning=False)

    @cached_property
    def order_rows(self) -> DataFrame:
        """Numbered order rows of the messages that pass."""
        rows = self.matched.join(self.passed, "msg_id", "left_semi")
        numbered = numbering.assign_ids(rows, self.id_blocks, ["header_seq", "item_seq"], "order_id")
        return numbered.select(
            "msg_id",
            F.col("item_seq").cast("int").alias("item_seq"),
            "order_id",
            "tenant_key",
            "user_id",
            "item_id",
            "name",
            "address",
            "item_name",
            "price",
            F.lit("N").alias("status"),
        )

    @cached_property
    def results(self) -> DataFrame:
        processed = self.row_counts.select("msg_id", F.col("rows").alias("processed"))
        return results.message_results(self.outcomes, processed, self.skips)

    @cached_property
    def receipts(self) -> DataFrame:
        return receipts.order_receipts(self.order_rows, self.decoded, self.tenants)

    @cached_property
    def message_counts(self) -> DataFrame:
        counts = ops.record_counts(self.shredded)
        matched = (
            self.items.join(self.headers.select("msg_id", "user_id"), ["msg_id", "user_id"], "left_semi")
            .groupBy("msg_id")
            .agg(F.count(F.lit(1)).alias("matched_rows"))
        )
        return counts.join(matched, "msg_id", "left").select(
            "msg_id",
            F.col("headers").cast("bigint").alias("headers"),
            F.col("items").cast("bigint").alias("items"),
            F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"),
        )


# -- jobs over a folder of tables ------------------------------------------------------


def decode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct message's body decoded strictly from EUC-KR, or its error code."""
    return Intake.from_tables(spark, base).decoded.select("msg_id", "byte_length", "text", "error_code")


def shred_message_records(spark: SparkSession, base: str) -> DataFrame:
    """One row per HEADER or ITEM record of every decodable, well-formed message."""
    return Intake.from_tables(spark, base).records.select(
        "msg_id", "record", "seq", "user_id", "name", "address", "status", "item_id", "item_name", "price"
    )


def message_counts(spark: SparkSession, base: str) -> DataFrame:
    """Headers, items and matched items per parsed message."""
    return Intake.from_tables(spark, base).message_counts


def order_violations(spark: SparkSession, base: str) -> DataFrame:
    """Every structural rule violation per parsed message, in check order."""
    return Intake.from_tables(spark, base).violations


def violation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per rejected message: total violations, the first three, and how many more."""
    return validation.violation_summary(Intake.from_tables(spark, base).violations)


def duplicate_headers(spark: SparkSession, base: str) -> DataFrame:
    """Messages with one user id on two or more headers that have items."""
    return Intake.from_tables(spark, base).duplicates


def receipt_field_checks(spark: SparkSession, base: str) -> DataFrame:
    """Messages whose receipt lines cannot be written, with the first offending row and field."""
    return Intake.from_tables(spark, base).receipt_checks


def order_results(spark: SparkSession, base: str) -> DataFrame:
    """Exactly one outcome per received message."""
    return Intake.from_tables(spark, base).results


def order_skips(spark: SparkSession, base: str) -> DataFrame:
    """Orphan items and childless headers of messages that do not fail."""
    return Intake.from_tables(spark, base).skips


def ingest_orders(spark: SparkSession, base: str) -> DataFrame:
    """New numbered order rows of the messages that pass every check."""
    return Intake.from_tables(spark, base).order_rows


def order_receipts(spark: SparkSession, base: str) -> DataFrame:
    """The receipt file of each message that yields rows."""
    return Intake.from_tables(spark, base).receipts


def receipt_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Receipt file names that two or more messages of one tenant would produce."""
    return receipts.receipt_name_collisions(Intake.from_tables(spark, base).receipts)


def label_errors(spark: SparkSession, base: str) -> DataFrame:
    """Failed or partial results labelled with error name, area and retryability."""
    return results.label_errors(Intake.from_tables(spark, base).results, results.error_catalog(spark))


def export_results(spark: SparkSession, base: str) -> DataFrame:
    """One JSON acknowledgement per message result."""
    return results.export_results(Intake.from_tables(spark, base).results)


def intake_error_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per day and tenant, messages per result and error code with their counts."""
    intake = Intake.from_tables(spark, base)
    joined = intake.results.join(intake.decoded.select("msg_id", "occurred_at"), "msg_id")
    return joined.groupBy(
        F.to_date("occurred_at").alias("day"), "tenant_key", "result", "error_code"
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("processed").cast("bigint").alias("processed"),
        F.sum("skipped").cast("bigint").alias("skipped"),
    )


def replay_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Failed messages with a retryable error and no later success of the same content.

    The latest success per (tenant, digest of the payload) is one aggregate row per content,
    so a content sent many times is compared once per failed copy, never
    pairwise.
    """
    intake = Intake.from_tables(spark, base)
    labelled = results.label_errors(intake.results, results.error_catalog(spark))
    res = intake.results.select("msg_id", "result")
    failed = (
        labelled.where(F.col("retryable"))
        .join(res.where(F.col("result") == results.FAIL), "msg_id", "left_semi")
        .select("msg_id", "error_code")
    )
    digest = F.sha2("payload", 256).alias("payload")
    msgs = intake.messages.select("msg_id", "tenant_key", "occurred_at", digest).dropDuplicates(["msg_id"])
    latest_good = (
        msgs.join(res.where(F.col("result").isin(results.SUCCESS, results.PARTIAL)), "msg_id", "left_semi")
        .groupBy("tenant_key", "payload")
        .agg(F.max(F.struct("occurred_at", "msg_id")).alias("_good"))
    )
    cand = msgs.join(failed, "msg_id").join(latest_good, ["tenant_key", "payload"], "left")
    superseded = F.coalesce(F.col("_good") > F.struct("occurred_at", "msg_id"), F.lit(False))
    return cand.where(~superseded).select("msg_id", "tenant_key", "occurred_at", "error_code")


def key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Primary keys of new order rows that repeat among them or already exist."""
    intake = Intake.from_tables(spark, base)
    return key_conflict_rows(intake.order_rows, intake.order_tb)


def key_conflict_rows(new_rows: DataFrame, existing: DataFrame) -> DataFrame:
    """(order_id, tenant_key) repeated among ``new_rows`` or already in ``existing`` (EAI-2002)."""
    counts = new_rows.groupBy("order_id", "tenant_key").agg(F.count(F.lit(1)).alias("occurrences"))
    dup = counts.where(F.col("occurrences") >= 2).select(
        "order_id", "tenant_key", F.lit("DUPLICATE_NEW").alias("kind"), "occurrences"
    )
    exists = counts.join(
        existing.select("order_id", "tenant_key"), ["order_id", "tenant_key"], "left_semi"
    ).select("order_id", "tenant_key", F.lit("EXISTS").alias("kind"), "occurrences")
    return dup.unionByName(exists)
