"""Run history: the service's pipe-delimited audit log as a typed table.

A log line is ``yyyy-MM-dd HH:mm:ss.SSS | `` followed by nine fixed-width
columns: interface id, the first 8 characters of the transaction id, step,
result, ok, skip and fail counts, elapsed ms and detail, with ``-`` for a
missing value.  Only START lines carry the full transaction id (in their
detail, ``txId=<id>``); other lines get it from the latest START line of the
same interface and short id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderweave.functions.text import trim_controls
from orderweave.operators.ordering import running_total
from orderweave.operators.results import FAIL, IF_ORDER, IF_SHIPMENT
from orderweave.operators.shipments import ACCEPTED

SEP = " | "
PIECES = 10
LAYOUT = "%-10s | %-8s | %-13s | %-7s | %5s | %4s | %4s | %6s | %s"
DETAIL_MAX = 120
DETAIL_KEEP = 117
STEPS = ("START", "SENDER", "VALIDATOR", "MAPPER", "RECEIVER_JDBC", "RECEIVER_FTP", "END")
RESULTS = ("SUCCESS", "PARTIAL", "FAIL", "ABORTED")
NUMBER_COLUMNS = ("ok", "skip", "fail", "elapsed_ms")

_TIME = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}\.\d{3})\z"
_INTEGER = r"\A[+-]?[0-9]+\z"


def parse_time(c: Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss.SSS`` string as timestamp_ntz, or null when it is not a valid time."""
    def part(i: int) -> Column:
        return F.regexp_extract(c, _TIME, i)

    valid = c.rlike(_TIME)
    ts = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(5,3)"),
    )
    return F.when(valid, ts)


def _dash_null(c: Column) -> Column:
    return F.when(c != "-", c)


def split_lines(run_log: DataFrame) -> DataFrame:
    """Split every log line; adds the pieces and the parse verdict.

    Columns added: ``_pieces`` (trimmed), ``_ts``, ``_numbers_ok``, ``_reason``
    (null when the line parses, else CONTINUATION, BAD_TIME, FIELD_COUNT or
    BAD_NUMBER, checked in that order).
    """
    body = F.regexp_replace("line", "\r\\z", "")
    pieces = F.transform(F.split(body, r" \| ", -1), lambda p: F.trim(p))
    df = run_log.withColumn("_pieces", pieces)
    ts = parse_time(F.get("_pieces", 0))
    numbers_ok = F.forall(
        F.slice("_pieces", 6, 4), lambda p: (p == "-") | (p.rlike(_INTEGER) & p.try_cast("bigint").isNotNull())
    )
    count_ok = F.size("_pieces") == PIECES
    reason = (
        F.when(F.col("line").rlike(r"\A[\t ]"), F.lit("CONTINUATION"))
        .when(parse_time(F.substring("line", 1, 23)).isNull(), F.lit("BAD_TIME"))
        .when(~count_ok, F.lit("FIELD_COUNT"))
        .when(ts.isNull() | ~numbers_ok, F.lit("BAD_NUMBER"))
    )
    return df.withColumn("_ts", ts).withColumn("_reason", reason)


def bad_log_lines(run_log: DataFrame) -> DataFrame:
    """Lines that are not history lines, with the reason; the line is kept unchanged."""
    return split_lines(run_log).where(F.col("_reason").isNotNull()).select(
        "line_id", "log_file", F.col("_reason").alias("reason"), "line"
    )


def parsed_lines(run_log: DataFrame) -> DataFrame:
    """History rows of the lines that parse, before the full transaction id is resolved."""
    ok = split_lines(run_log).where(F.col("_reason").isNull())

    def piece(i: int) -> Column:
        return _dash_null(F.get("_pieces", i))

    def number(i: int) -> Column:
        return piece(i).cast("bigint")

    return ok.select(
        "line_id",
        "log_file",
        F.col("_ts").alias("ts"),
        piece(1).alias("if_id"),
        piece(2).alias("tx_id"),
        piece(3).alias("step"),
        piece(4).alias("result"),
        number(5).alias("ok"),
        number(6).alias("skip"),
        number(7).alias("fail"),
        number(8).alias("elapsed_ms"),
        piece(9).alias("detail"),
    )


def start_tx_id() -> Column:
    """The full transaction id a START line carries in its detail, else null."""
    full = F.regexp_extract(F.coalesce(F.col("detail"), F.lit("")), r"txId=(\S+)", 1)
    return F.when((F.col("step") == "START") & (full != ""), full)


def resolve_full_ids(parsed: DataFrame) -> DataFrame:
    """Add ``full_tx_id`` from the latest START line at or before each line.

    The window groups lines by (if_id, short id), which are small groups; a
    line missing either key gets a group of its own and no full id.
    """
    keyed = F.when(F.col("if_id").isNotNull() & F.col("tx_id").isNotNull(), F.lit(True))
    part_if = F.coalesce(F.col("if_id"), F.lit(""))
    part_tx = F.when(keyed, F.col("tx_id")).otherwise(F.concat(F.lit("\u0000"), F.col("line_id").cast("string")))
    w = (
        Window.partitionBy(part_if, part_tx)
        .orderBy("ts", "line_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full = F.when(keyed, F.last(start_tx_id(), ignorenulls=True).over(w))
    return parsed.withColumn("full_tx_id", full)


HISTORY_COLUMNS = ["line_id", "log_file", "ts", "if_id", "tx_id", "full_tx_id", "step", "result",
                   "ok", "skip", "fail", "elapsed_ms", "detail"]


def load_run_history(run_log: DataFrame) -> DataFrame:
    return resolve_full_ids(parsed_lines(run_log)).select(*HISTORY_COLUMNS)


def daily_summary(history: DataFrame) -> DataFrame:
    ends = history.where(F.col("step") == "END")
    return ends.groupBy(F.to_date("ts").alias("day"), "if_id").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.count(F.when(F.col("result") == r, 1)).alias(r.lower()) for r in RESULTS],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"{c}_rows") for c in ("ok", "skip", "fail")],
    )


def unfinished_runs(history: DataFrame) -> DataFrame:
    runs = history.where(F.col("full_tx_id").isNotNull())
    order = F.struct("ts", "line_id")
    per_run = runs.groupBy("full_tx_id").agg(
        F.max(F.when(F.col("step") == "START", 1)).alias("_start"),
        F.max(F.when(F.col("step") == "END", 1)).alias("_end"),
        F.min_by("if_id", F.when(F.col("step") == "START", order)).alias("if_id"),
        F.min(F.when(F.col("step") == "START", F.col("ts"))).alias("started_at"),
        F.max_by(F.struct("step", "result"), order).alias("_last"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_run.where(F.col("_start").isNotNull() & F.col("_end").isNull()).select(
        "full_tx_id", "if_id", "started_at", F.col("_last.step").alias("last_step"),
        F.col("_last.result").alias("last_result"), "lines",
    )


def short_id_collisions(history: DataFrame) -> DataFrame:
    starts = history.where((F.col("step") == "START") & F.col("full_tx_id").isNotNull())
    per_short = starts.groupBy("if_id", "tx_id").agg(
        F.count_distinct("full_tx_id").alias("runs"),
        F.min("ts").alias("first_at"),
        F.max("ts").alias("last_at"),
    )
    return per_short.where(F.col("runs") >= 2)


def step_failures(history: DataFrame) -> DataFrame:
    steps = history.where(F.col("step").isNotNull() & ~F.col("step").isin("START", "END"))
    code = F.regexp_extract(F.coalesce(F.col("detail"), F.lit("")), r"EAI-[0-9]{4}", 0)
    return steps.groupBy(
        F.to_date(F.date_trunc("week", "ts")).alias("week"),
        "if_id",
        "step",
        F.when(code != "", code).alias("error_code"),
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("result") == "FAIL", 1)).alias("failed"),
    )


def run_duration_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of END elapsed times per day and interface.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group size), merged map-side, so no group is collected.
    """
    ends = history.where((F.col("step") == "END") & F.col("elapsed_ms").isNotNull())
    return ends.groupBy(F.to_date("ts").alias("day"), "if_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("elapsed_ms", 0.5, accuracy).cast("bigint").alias("p50_ms"),
        F.percentile_approx("elapsed_ms", 0.95, accuracy).cast("bigint").alias("p95_ms"),
    )


def _cell(c: Column) -> Column:
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit("-")).otherwise(c)


def clean_detail(detail: Column) -> Column:
    """Pipes become '/', CR and LF spaces, then trim; over 120 characters keeps 117 plus '...'."""
    d = trim_controls(F.translate(F.translate(detail, "|", "/"), "\r\n", "  "))
    return F.when(F.length(d) > DETAIL_MAX, F.concat(F.substring(d, 1, DETAIL_KEEP), F.lit("..."))).otherwise(d)


def export_history(history: DataFrame) -> DataFrame:
    """Render history rows as log lines in the service's fixed-width layout."""
    cells = [
        _cell(F.col("if_id")),
        _cell(F.substring("tx_id", 1, 8)),
        _cell(F.col("step")),
        _cell(F.col("result")),
        *[_cell(F.col(c).cast("string")) for c in NUMBER_COLUMNS],
        _cell(clean_detail(F.col("detail"))),
    ]
    line = F.concat(
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSS"), F.lit(SEP), F.format_string(LAYOUT, *cells)
    )
    return history.select("line_id", line.alias("line"))


def history_of_dispatch(read: DataFrame, results: DataFrame, run_id: str) -> DataFrame:
    """Audit rows of one dispatch run: START, four steps per chunk read, END, per tenant.

    ``read`` holds the run's screened rows with ``chunk_no`` and ``outcome``;
    ``results`` one dispatch result per tenant.  Per chunk: SENDER (rows
    read), VALIDATOR (accepted and skipped), MAPPER and RECEIVER_JDBC
    (shipments made).  A tenant whose counter is malformed fails at MAPPER, one
    whose chunk the shipment table refused at RECEIVER_JDBC, in the chunk that
    ``failed_chunk`` of ``results`` names (without that column, the first).
    Chunks are counted per (tenant, chunk), so no tenant's rows are gathered in
    one place.
    """
    per_chunk = read.groupBy("tenant_key", "chunk_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("outcome") == ACCEPTED, 1)).alias("accepted"),
    )
    last = F.col("failed_chunk") if "failed_chunk" in results.columns else F.lit(1)
    run_end = F.when(F.col("error_code").isNotNull(), last).alias("_last")
    chunk = per_chunk.join(results.select("tenant_key", "error_code", run_end), "tenant_key", "left")
    failed = F.coalesce(F.col("chunk_no") >= F.col("_last"), F.lit(False))
    skipped = F.col("rows") - F.col("accepted")
    none_l = F.lit(None).cast("bigint")

    def step(k: int, name: str, result, ok, skip, detail):
        return F.struct(
            (F.col("chunk_no") * 4 + k - 3).cast("int").alias("step_no"),
            F.lit(name).alias("step"),
            result.alias("result"),
            ok.cast("bigint").alias("ok"),
            skip.cast("bigint").alias("skip"),
            detail.alias("detail"),
        )

    chunk_label = F.concat(F.lit("CHUNK="), F.col("chunk_no").cast("string"))
    ends_here = F.coalesce(F.col("chunk_no") == F.col("_last"), F.lit(False))
    mapper_fails = ends_here & F.col("error_code").startswith("EAI-4")
    write_fails = ends_here & ~F.col("error_code").startswith("EAI-4")
    steps = F.array_compact(
        F.array(
            step(1, "SENDER", F.lit("OK"), F.col("rows"), none_l,
                 F.concat(chunk_label, F.lit(" ROWS="), F.col("rows").cast("string"))),
            step(2, "VALIDATOR", F.when(skipped > 0, F.lit("PARTIAL")).otherwise(F.lit("OK")), F.col("accepted"),
                 skipped, chunk_label),
            step(3, "MAPPER", F.when(mapper_fails, F.lit(FAIL)).otherwise(F.lit("OK")),
                 F.when(mapper_fails, F.lit(0)).otherwise(F.col("accepted")), none_l,
                 F.when(mapper_fails, F.col("error_code")).otherwise(chunk_label)),
            F.when(~mapper_fails, step(
                4, "RECEIVER_JDBC", F.when(write_fails, F.lit(FAIL)).otherwise(F.lit("OK")),
                F.when(write_fails, F.lit(0)).otherwise(F.col("accepted")), none_l,
                F.when(write_fails, F.col("error_code")).otherwise(chunk_label))),
        )
    )
    middle = chunk.where(~failed | ends_here).select("tenant_key", F.explode(steps).alias("s"))
    last_step = chunk.groupBy("tenant_key").agg(F.max("chunk_no").alias("_chunks"))
    ends = results.join(last_step, "tenant_key", "left").select(
        "tenant_key",
        F.struct(
            F.lit(1).alias("step_no"), F.lit("START").alias("step"), F.lit(None).cast("string").alias("result"),
            none_l.alias("ok"), none_l.alias("skip"), F.lit("TRIGGER=SCHEDULED").alias("detail"),
        ).alias("start"),
        F.struct(
            (F.coalesce("_chunks", F.lit(0)) * 4 + 2).cast("int").alias("step_no"),
            F.lit("END").alias("step"),
            F.col("result").alias("result"),
            F.col("processed").alias("ok"),
            F.col("skipped").alias("skip"),
            F.coalesce(
                F.col("error_code"),
                F.when(F.size("skip_detail") > 0, F.concat(F.lit("skip={"), F.array_join(F.transform(
                    F.array_sort(F.map_entries("skip_detail")),
                    lambda e: F.concat(e["key"], F.lit("="), e["value"].cast("string"))), ", "), F.lit("}"))),
            ).alias("detail"),
        ).alias("end"),
    )
    bounds = ends.select("tenant_key", F.explode(F.array("start", "end")).alias("s"))
    rows = middle.unionByName(bounds)
    return rows.select(
        F.concat(F.lit(run_id + ":"), F.col("tenant_key")).alias("tx_id"),
        F.lit(IF_SHIPMENT).alias("if_id"),
        "tenant_key",
        F.col("s.step_no").alias("step_no"),
        F.col("s.step").alias("step"),
        F.col("s.result").alias("result"),
        F.col("s.ok").alias("ok"),
        F.col("s.skip").alias("skip"),
        F.when(F.col("s.step") == "END", F.when(F.col("s.result") == FAIL, 1).otherwise(0)).cast("bigint").alias(
            "fail"),
        F.col("s.detail").alias("detail"),
    )


def error_code() -> Column:
    """The first error code in a line's detail, or null."""
    return F.nullif(F.regexp_extract(F.coalesce("detail", F.lit("")), r"EAI-[0-9]{4}", 0), F.lit(""))


#: codes by which a run shows that a system it needs is down
OUTAGE_CODES = {"DATABASE": ("EAI-2001",), "FILE_SERVER": ("EAI-3001", "EAI-3002", "EAI-3005")}


def service_outages(lines: DataFrame) -> DataFrame:
    """When the database or the file server was down, from the END lines of finished runs.

    A run fails on a system by one of its ``OUTAGE_CODES`` and shows that it
    works by having stored rows; dispatch runs write no files and say nothing
    about the file server.  An outage is an unbroken series of failures in
    order of (ts, line_id).  Columns: system, first_line_id, started_at,
    ended_at (the next run that got through, null if none did), failed_runs.

    The working runs before a line are counted in ranges of time, so no task
    reads the whole log of a system.
    """
    stored = F.col("result").isin("SUCCESS", "PARTIAL") & (F.col("ok") > 0)
    seen = []
    for system, codes in OUTAGE_CODES.items():
        down = F.coalesce(error_code().isin(*codes), F.lit(False))
        works = stored if system == "DATABASE" else stored & (F.col("if_id") == IF_ORDER)
        state = F.when(down, F.lit(0)).when(works, F.lit(1))
        seen.append(F.struct(F.lit(system).alias("system"), state.alias("works")))
    runs = lines.where(F.col("step") == "END").select("ts", "line_id", F.explode(F.array(*seen)).alias("s"))
    runs = runs.select("ts", "line_id", "s.system", "s.works").where("works is not null")
    placed = running_total(runs, ["system"], ["ts", "line_id"], "works", "before")
    outages = placed.where("works = 0").groupBy("system", "before").agg(
        F.min(F.struct("ts", "line_id")).alias("first"), F.count(F.lit(1)).alias("failed_runs")
    )
    ends = placed.where("works = 1").select("system", "before", F.col("ts").alias("ended_at"))
    return outages.join(ends, ["system", "before"], "left").select(
        "system", F.col("first.line_id").alias("first_line_id"), F.col("first.ts").alias("started_at"), "ended_at", "failed_runs"
    )


def recovery_actions(messages: DataFrame, history: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each received request needs, by what the service logged for it: msg_id, tenant_key, action.

    NONE: it was stored with its receipt, or refused for a reason that a retry
    does not change.  RECEIPT: its orders were stored, but not the receipt file.
    INTAKE: it was never stored, or never seen by the log.
    """
    end, code = F.col("step") == "END", error_code()
    done = (end & ((F.col("result") == "SUCCESS") | ((F.col("result") == "PARTIAL") & code.isNull()))) | (
        (F.col("step") == "RECEIVER_FTP") & (F.col("result") == "OK")
    )
    kept = (end & (F.col("result") == "PARTIAL")) | (
        (F.col("step") == "RECEIVER_JDBC") & (F.col("result") == "OK") & ~F.col("ok").eqNullSafe(F.lit(0))
    )
    last = F.max(F.when(end, F.struct("ts", "line_id", "result", code.alias("error_code"))))
    logged = history.where("full_tx_id is not null").groupBy(F.col("full_tx_id").alias("msg_id")).agg(
        F.bool_or(F.coalesce(done, F.lit(False))).alias("done"), F.bool_or(F.coalesce(kept, F.lit(False))).alias("kept"), last.alias("last")
    )
    logged = logged.select("msg_id", "done", "kept", "last.result", "last.error_code").join(
        F.broadcast(catalog.select("error_code", "retryable")), "error_code", "left"  # one row per error code
    )
    final = (F.col("result") == "FAIL") & F.col("error_code").isNotNull() & ~F.coalesce("retryable", F.lit(False))
    action = F.when(F.col("done"), "NONE").when(F.col("kept"), "RECEIPT").when(final, "NONE").otherwise("INTAKE")
    requests = messages.select("msg_id", "tenant_key").dropDuplicates(["msg_id"])
    return requests.join(logged, "msg_id", "left").select("msg_id", "tenant_key", action.alias("action"))


def compare_with_log(results: DataFrame, history: DataFrame) -> DataFrame:
    """Each intake result beside the END line that the service logged for the same transaction.

    ``results`` has msg_id, result, processed and skipped; ``history`` is a
    parsed intake log.  The latest END line of a run counts.  finding is
    NO_MESSAGE, NO_RUN, NO_END, DIFFERENT (a null equals nothing) or AGREE.
    """
    ending = F.when(F.col("step") == "END", F.struct("ts", "line_id", "result", "ok", "skip"))
    runs = history.where(F.col("full_tx_id").isNotNull()).groupBy("full_tx_id").agg(F.max(ending).alias("end"))
    both = results.join(runs, F.col("msg_id") == F.col("full_tx_id"), "full")
    same = (
        (F.col("result") == F.col("end.result"))
        & (F.col("processed") == F.col("end.ok"))
        & (F.col("skipped") == F.col("end.skip"))
    )
    finding = (
        F.when(F.col("msg_id").isNull(), "NO_MESSAGE")
        .when(F.col("full_tx_id").isNull(), "NO_RUN")
        .when(F.col("end").isNull(), "NO_END")
        .when(F.coalesce(same, F.lit(False)), "AGREE")
        .otherwise("DIFFERENT")
    )
    return both.select(
        F.coalesce("msg_id", "full_tx_id").alias("msg_id"),
        finding.alias("finding"),
        "result",
        "processed",
        "skipped",
        F.col("end.result").alias("log_result"),
        F.col("end.ok").alias("log_ok"),
        F.col("end.skip").alias("log_skip"),
    )


def overlapping_runs(history: DataFrame, if_id: str, lock_minutes: int = 4) -> DataFrame:
    """Pairs of runs of one interface that worked at the same time.

    Runs without a SENDER line read nothing and do not count; a run without an
    END line lasts until its lock expires.  Every run is listed under each
    hour it touches and meets the runs that start in that hour, so only runs
    close in time are compared.
    """

    def at(step: str) -> Column:
        return F.when(F.col("step") == step, F.col("ts"))

    runs = (
        history.where(F.col("full_tx_id").isNotNull() & (F.col("if_id") == if_id))
        .groupBy(F.col("full_tx_id").alias("id"))
        .agg(F.min(at("START")).alias("start"), F.max(at("END")).alias("end"), F.count(at("SENDER")).alias("sent"))
        .where("sent > 0 and start is not null")
    )
    expiry = F.col("start") + F.make_dt_interval(mins=F.lit(lock_minutes))
    runs = runs.select("id", "start", F.coalesce("end", expiry).alias("end"))
    epoch = F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")

    def hour(c: str) -> Column:
        return F.timestamp_diff("HOUR", epoch, F.col(c))

    first = runs.where(F.col("end") > F.col("start")).select(
        F.col("id").alias("first_tx_id"), F.col("start").alias("first_start"), F.col("end").alias("first_end"),
        F.explode(F.sequence(hour("start"), hour("end"))).alias("hour"),
    )
    second = runs.select(
        F.col("id").alias("second_tx_id"), F.col("start").alias("second_started_at"), F.col("end").alias("second_end"),
        hour("start").alias("hour"),
    )
    earlier = F.struct("first_start", "first_tx_id") < F.struct(
        F.col("second_started_at").alias("first_start"), F.col("second_tx_id").alias("first_tx_id")
    )
    pairs = first.join(second, "hour").where(earlier & (F.col("second_started_at") < F.col("first_end")))
    overlap = F.timestamp_diff("MILLISECOND", F.col("second_started_at"), F.least("first_end", "second_end"))
    return pairs.select("first_tx_id", "second_tx_id", "second_started_at", overlap.alias("overlap_ms"))
