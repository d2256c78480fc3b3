"""Audit jobs over the run logs, and the history of an intake run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderweave.operators import history
from orderweave.operators.results import FAIL, IF_ORDER
from orderweave.plans.dispatch import Dispatch
from orderweave.plans.intake import Intake
from orderweave.sources.run_tables import write_run
from orderweave.sources.tables import Tables


def load_run_history(spark: SparkSession, base: str) -> DataFrame:
    """The run log parsed into a typed history table; unparsable lines are left out."""
    return history.load_run_history(Tables(spark, base).run_log)


def bad_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Run log lines that are not history lines, with the reason."""
    return history.bad_log_lines(Tables(spark, base).run_log)


def daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Finished runs per day and interface by result, with row totals."""
    return history.daily_summary(load_run_history(spark, base))


def unfinished_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs that logged START but never END, with the last step reached."""
    return history.unfinished_runs(load_run_history(spark, base))


def short_id_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Short transaction ids shared by two or more runs."""
    return history.short_id_collisions(load_run_history(spark, base))


def step_failures(spark: SparkSession, base: str) -> DataFrame:
    """Step lines and failures per week, interface, step and error code."""
    return history.step_failures(load_run_history(spark, base))


def run_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 95th percentile run time per day and interface."""
    return history.run_duration_quantiles(load_run_history(spark, base))


def overlapping_dispatches(spark: SparkSession, base: str) -> DataFrame:
    """Shipment dispatch runs that worked at the same time although a lock should keep them apart."""
    return history.overlapping_runs(load_run_history(spark, base), "IF-SHP-001")


def service_outages(spark: SparkSession, base: str) -> DataFrame:
    """When the database or the file server was down, by all logs of intake and dispatch."""
    t = Tables(spark, base)
    return history.service_outages(history.parsed_lines(t.run_log).unionByName(history.parsed_lines(t.intake_log)))


def results_vs_log(spark: SparkSession, base: str) -> DataFrame:
    """Each intake result compared with what the service logged for the same request."""
    results = Intake.from_tables(spark, base).results.select("msg_id", "result", "processed", "skipped")
    return history.compare_with_log(results, history.load_run_history(Tables(spark, base).intake_log))


def export_history(spark: SparkSession, base: str) -> DataFrame:
    """History rows rendered back as fixed-width log lines."""
    return history.export_history(load_run_history(spark, base))


# Step that fails for each intake error code; every other step before it is OK.
FAILING_STEP = {
    "EAI-1003": "SENDER",
    "EAI-1004": "SENDER",
    "EAI-1001": "VALIDATOR",
    "EAI-1002": "MAPPER",
    "EAI-3004": "MAPPER",
    "EAI-4002": "MAPPER",
    "EAI-4005": "MAPPER",
    "EAI-2002": "RECEIVER_JDBC",
    "EAI-3005": "RECEIVER_FTP",
}


def intake_history(results: DataFrame, messages: DataFrame) -> DataFrame:
    """Audit rows of an intake run: START, each step reached, END; no names or addresses.

    ``results`` are message results; ``messages`` give each message's time,
    which becomes the rows' ``ts`` (and ``day``), so a rerun writes the same
    rows.  The steps of one message are a fixed array turned into rows with
    ``inline``; nothing is grouped.
    """
    failing = F.coalesce(
        *[F.when(F.col("error_code") == code, F.lit(step)) for code, step in FAILING_STEP.items()],
        F.when(F.col("error_code").isNotNull(), F.lit("MAPPER")),
    )
    fail_rank = F.coalesce(
        F.array_position(F.array(*[F.lit(s) for s in history.STEPS]), failing), F.lit(len(history.STEPS))
    )
    detail = F.when(F.col("error_code").isNotNull(), F.col("error_code")).when(
        F.size("skip_detail") > 0,
        F.concat(
            F.lit("skip={"),
            F.array_join(
                F.transform(
                    F.array_sort(F.map_entries("skip_detail")),
                    lambda e: F.concat(e["key"], F.lit("="), e["value"].cast("string")),
                ),
                ", ",
            ),
            F.lit("}"),
        ),
    )
    none_l = F.lit(None).cast("bigint")
    none_s = F.lit(None).cast("string")

    def step_row(i: int, name: str):
        is_fail = F.lit(i + 1) == fail_rank
        result = F.when(is_fail, F.lit(FAIL)).otherwise(F.lit("OK"))
        return F.when(
            F.lit(i + 1) <= fail_rank,
            F.struct(
                F.lit(name).alias("step"),
                result.alias("result"),
                none_l.alias("ok"),
                none_l.alias("skip"),
                none_l.alias("fail"),
                F.when(is_fail, F.col("error_code")).alias("detail"),
            ),
        )

    start = F.struct(
        F.lit("START").alias("step"), none_s.alias("result"), none_l.alias("ok"), none_l.alias("skip"),
        none_l.alias("fail"), F.concat(F.lit("txId="), F.col("msg_id")).alias("detail"),
    )
    end = F.struct(
        F.lit("END").alias("step"),
        F.col("result").alias("result"),
        F.col("processed").alias("ok"),
        F.col("skipped").alias("skip"),
        F.when(F.col("result") == FAIL, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("fail"),
        detail.alias("detail"),
    )
    middle = [step_row(i, s) for i, s in enumerate(history.STEPS) if s not in ("START", "END")]
    steps = F.array_compact(F.array(start, *middle, end))
    joined = results.join(messages.select("msg_id", "occurred_at").dropDuplicates(["msg_id"]), "msg_id")
    rows = joined.select(
        F.col("msg_id").alias("tx_id"),
        F.col("occurred_at").alias("ts"),
        F.posexplode(steps).alias("_pos", "_s"),
    )
    return rows.select(
        "tx_id",
        F.lit(IF_ORDER).alias("if_id"),
        (F.col("_pos") + 1).cast("int").alias("step_no"),
        F.col("_s.step").alias("step"),
        F.col("_s.result").alias("result"),
        F.col("_s.ok").alias("ok"),
        F.col("_s.skip").alias("skip"),
        F.col("_s.fail").alias("fail"),
        F.col("_s.detail").alias("detail"),
        "ts",
        F.to_date("ts").alias("day"),
    )


def build_history(spark: SparkSession, base: str) -> DataFrame:
    """Audit history of an intake run over the received messages."""
    intake = Intake.from_tables(spark, base)
    return intake_history(intake.results, intake.messages).drop("ts", "day")


def dispatch_history(spark: SparkSession, base: str) -> DataFrame:
    """Audit history of one dispatch run over the order and shipment tables, per tenant."""
    t = Tables(spark, base)
    run = Dispatch(t.order_tb, t.shipment_tb)
    return history.history_of_dispatch(run.read, run.results(t.tenants), "dispatch")


def write_run_history(spark: SparkSession, run_log: DataFrame, out_dir: str, run_id: str) -> None:
    """Write the parsed history (partitioned by day of ts, then run) and the quarantined lines.

    A repeated run id replaces its own partitions, so loading the same log
    files again adds nothing twice.
    """
    rows = history.load_run_history(run_log).withColumn("day", F.to_date("ts"))
    write_run(rows, f"{out_dir}/history", run_id, partition_by=("day",))
    write_run(history.bad_log_lines(run_log), f"{out_dir}/quarantine", run_id)
