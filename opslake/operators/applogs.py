"""Application logs: multi-line records, layout parsing and the reports on them.

Input is one row per physical line ``(stream, seq, ingestion_time, message)``.
Continuation lines (stack frames, ``Caused by:``) are joined to the record
before them per stream in ``seq`` order; record starts are found with a
blocked running max so a very large stream is still split across tasks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslake.operators.ordered import positions, running_max
from opslake.session import materialize

# A line starts a record when it opens a JSON object, begins with a date and
# time (yyyy-MM-dd then 'T' or a space, then HH:mm), or is a function
# START/END/REPORT line.
RECORD_START = (r"^(\{|\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"
                r"|START RequestId:|END RequestId:|REPORT RequestId:)")
SEQ_BLOCK = 1 << 16


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines once per (stream, seq): shipped copies are identical rows."""
    return lines.dropDuplicates(["stream", "seq"])


def service_of(stream: Column) -> Column:
    """The service part of ``<service>/<instance>``."""
    return F.substring_index(stream, "/", 1)


def merge_multiline(lines: DataFrame, start_pattern: str = RECORD_START) -> DataFrame:
    """One row per record: continuation lines join the record before them.

    Lines before a stream's first start line form one record.  ``record`` is
    the lines joined by a newline in ``seq`` order.
    """
    # One shuffle by (stream, seq block) serves both the de-duplication and
    # the per-block running window: hash partitioning on (stream, block)
    # satisfies the grouping on (stream, block, seq) as well.
    blocked = (lines.withColumn("_seqblk", F.floor(F.col("seq") / SEQ_BLOCK))
               .repartition("stream", "_seqblk")
               .dropDuplicates(["stream", "_seqblk", "seq"]))
    base = blocked.withColumn("_start", F.col("message").rlike(start_pattern))
    marked = running_max(base, ["stream"], ["seq"],
                         F.when(F.col("_start"), F.col("seq")), F.col("_seqblk"), "_rec")
    marked = marked.withColumn("_rec", F.coalesce(F.col("_rec"), F.lit(-1).cast("long")))
    grouped = marked.groupBy("stream", "_rec").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("line_count"),
        F.min_by("ingestion_time", "seq").alias("ingestion_time"),
        F.array_sort(F.collect_list(F.struct("seq", "message"))).alias("_lines"))
    return grouped.select(
        "stream", "first_seq", "last_seq", "line_count", "ingestion_time",
        F.array_join(F.transform("_lines", lambda x: x["message"]), "\n").alias("record"))


_APP_JSON_SCHEMA = T.MapType(T.StringType(), T.StringType())
TEXT_LAYOUT = (r"^(\S+)\s+(\S+)\s+\[([^\]]*)\]\s+\[trace=([^\]]*)\]\s+\[user=([^\]]*)\]\s+"
               r"(.*?)\s*\(duration=(\d+)ms\)")
CI_LAYOUT = (r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3})\+0000 \[id=(\d+)\] "
             r"(?i)(SEVERE|WARNING|INFO)(?-i) (\S+): (.*)$")
FUNCTION_LAYOUT = r"^(START|END|REPORT) RequestId:"

APP_RECORD_COLUMNS = ["stream", "first_seq", "layout", "event_time", "level", "service",
                      "trace_id", "user_id", "action", "duration_ms", "message"]


class ParsedRecords(NamedTuple):
    parsed: DataFrame
    rejected: DataFrame


def parse_records(records: DataFrame) -> ParsedRecords:
    """Typed columns from the first line of each record, by layout.

    Layouts: ``json`` (object with a level field), ``metrics`` (object without
    one), ``text``, ``ci`` (controller lines; SEVERE is ERROR, WARNING is
    WARN) and ``function`` (START/END/REPORT).  Records whose first line
    matches none are rejected.
    """
    first = F.substring_index(F.col("record"), "\n", 1)
    df = records.withColumn("_first", first)
    m = F.from_json(F.col("_first"), _APP_JSON_SCHEMA)
    df = df.withColumn("_m", F.when(F.startswith(F.col("_first"), F.lit("{")), m))
    has_level = F.map_contains_key(F.col("_m"), "level")
    is_obj = F.col("_m").isNotNull()

    def tx(i: int) -> Column:
        return F.regexp_extract(F.col("_first"), TEXT_LAYOUT, i)

    def ci(i: int) -> Column:
        return F.regexp_extract(F.col("_first"), CI_LAYOUT, i)

    text_ok = F.col("_first").rlike(TEXT_LAYOUT)
    ci_ok = F.col("_first").rlike(CI_LAYOUT)
    fn_ok = F.col("_first").rlike(FUNCTION_LAYOUT)
    layout = (F.when(is_obj & has_level, "json").when(is_obj, "metrics")
              .when(ci_ok, "ci").when(text_ok, "text").when(fn_ok, "function"))
    df = df.withColumn("layout", layout)
    lay = F.col("layout")

    def mget(k: str) -> Column:
        return F.col("_m")[k]

    ci_level = F.upper(ci(3))
    out = df.select(
        "stream", "first_seq", "layout",
        F.when(lay == "json", F.try_to_timestamp(mget("timestamp")))
         .when(lay == "metrics", F.timestamp_millis(F.expr("try_cast(_m['timestamp'] as bigint)")))
         .when(lay == "text", F.try_to_timestamp(tx(1)))
         .when(lay == "ci", F.try_to_timestamp(ci(1), F.lit("yyyy-MM-dd HH:mm:ss.SSS")))
         .alias("event_time"),
        F.when(lay == "json", F.upper(mget("level")))
         .when(lay == "text", F.upper(tx(2)))
         .when(lay == "ci", F.when(ci_level == "SEVERE", "ERROR")
               .when(ci_level == "WARNING", "WARN").otherwise(ci_level))
         .alias("level"),
        F.when(lay.isin("json", "metrics"), mget("service"))
         .when(lay == "text", tx(3))
         .when(lay == "ci", service_of(F.col("stream")))
         .alias("service"),
        F.when(lay.isin("json", "metrics"), mget("traceId")).when(lay == "text", tx(4))
         .alias("trace_id"),
        F.when(lay.isin("json", "metrics"), mget("userId")).when(lay == "text", tx(5))
         .alias("user_id"),
        F.when(lay.isin("json", "metrics"), mget("action")).alias("action"),
        F.when(lay.isin("json", "metrics"), F.expr("try_cast(_m['duration'] as bigint)"))
         .when(lay == "text", tx(7).cast("bigint"))
         .alias("duration_ms"),
        F.when(lay == "json", mget("message")).when(lay == "text", tx(6))
         .when(lay == "ci", ci(5)).when(lay.isin("function", "metrics"), F.col("_first"))
         .alias("message"),
        "record",
    )
    parsed = out.filter(F.col("layout").isNotNull()).select(*APP_RECORD_COLUMNS)
    rejected = out.filter(F.col("layout").isNull()).select("stream", "first_seq", "record")
    return ParsedRecords(parsed, rejected)


# Alert rules: (rule, kind, severity), searched case-sensitively anywhere in
# a line; kind "literal" is a plain substring, "regex" a regular expression.
ALERT_RULES = [
    ("OutOfMemoryError", "literal", "CRITICAL"),
    ("hudson.remoting.ChannelClosedException", "literal", "HIGH"),
    ("ExecutorStepExecution$PlaceholderTask", "literal", "MEDIUM"),
    ("java.lang.OutOfMemoryError", "literal", "CRITICAL"),
    ("Connection refused", "literal", "HIGH"),
    ("Agent went offline during the build", "literal", "HIGH"),
    ("Build step.*failed with exception", "regex", "MEDIUM"),
    ("ERROR.*Authentication failed", "regex", "HIGH"),
]
NOTIFY_SEVERITIES = ("CRITICAL", "HIGH")


def pattern_alerts(lines: DataFrame, rules=ALERT_RULES, text_col: str = "message") -> DataFrame:
    """One alert per (line, matching rule), flagged for notification.

    The rule table is small configuration, so the matches are an array of
    rule structs built in one projection and exploded: one pass, no join.
    """
    text = F.col(text_col)
    hits = []
    for rule, kind, severity in rules:
        cond = F.contains(text, F.lit(rule)) if kind == "literal" else text.rlike(rule)
        hits.append(F.when(cond, F.struct(F.lit(rule).alias("rule"),
                                          F.lit(severity).alias("severity"))))
    matched = lines.withColumn("_hits", F.filter(F.array(*hits), lambda h: h.isNotNull()))
    return matched.select(
        "stream", "seq", F.explode("_hits").alias("_h"), F.col("ingestion_time").alias("alert_time")
    ).select("stream", "seq", F.col("_h.rule").alias("rule"), F.col("_h.severity").alias("severity"),
             F.col("_h.severity").isin(*NOTIFY_SEVERITIES).alias("notify"), "alert_time")


def group_alerts(alerts: DataFrame, quiet: str = "30 minutes") -> DataFrame:
    """Incidents per (rule, stream): a new one starts after ``quiet`` with no alert.

    Spark's session windows keep a gap of exactly ``quiet`` inside one
    session, and merge sessions inside each task before the shuffle.
    """
    return (alerts.groupBy("rule", "stream", F.session_window("alert_time", quiet))
            .agg(F.min("alert_time").alias("first_at"), F.max("alert_time").alias("last_at"),
                 F.count(F.lit(1)).alias("alerts"), F.max("severity").alias("severity"))
            .select("rule", "stream", "first_at", "last_at", "alerts", "severity"))


def daily_error_bins(records: DataFrame, limit: int = 100) -> DataFrame:
    errs = records.filter((F.col("level") == "ERROR") & F.col("event_time").isNotNull()
                          & F.col("service").isNotNull())
    return (errs.groupBy(F.to_date("event_time").alias("day"), "service")
            .agg(F.count(F.lit(1)).alias("errors"),
                 F.avg("duration_ms").alias("mean_duration_ms"),
                 F.max("duration_ms").alias("max_duration_ms"))
            .withColumn("spike", F.col("errors") > limit))


def top_error_messages(records: DataFrame, n: int = 5) -> DataFrame:
    errs = records.filter((F.col("level") == "ERROR") & F.col("service").isNotNull()
                          & F.col("message").isNotNull())
    counted = errs.groupBy("service", "message").agg(F.count(F.lit(1)).alias("occurrences"))
    # Ranks come from range-partitioned positions, so a service with very many
    # distinct messages is not sorted in one task.
    ranked = positions(counted, ["service"], [F.col("occurrences").desc(),
                                              F.col("message").cast("binary").asc()], "rank")
    return (ranked.filter(F.col("rank") <= n)
            .select("service", F.col("rank").cast("int"), "message", "occurrences"))


def invocation_report(lines: DataFrame) -> DataFrame:
    """Cold starts, init and run times and memory use per function."""
    rep = distinct_lines(lines).filter(F.startswith("message", F.lit("REPORT RequestId:")))
    msg = F.col("message")

    def num(pat: str) -> Column:
        return F.regexp_extract(msg, pat, 1)

    fields = rep.select(
        service_of(F.col("stream")).alias("function"),
        F.expr("try_cast(regexp_extract(message, '\\tDuration: ([0-9.]+) ms', 1) as double)")
         .alias("duration"),
        F.when(msg.rlike(r"\tInit Duration: [0-9.]+ ms"),
               num(r"\tInit Duration: ([0-9.]+) ms").cast("double")).alias("init"),
        F.expr("try_cast(regexp_extract(message, '\\tMemory Size: ([0-9]+) MB', 1) as double)")
        .alias("size_mb"),
        F.expr("try_cast(regexp_extract(message, '\\tMax Memory Used: ([0-9]+) MB', 1) as double)")
        .alias("used_mb"))
    pct = F.try_divide(100.0 * F.col("used_mb"), F.col("size_mb"))
    return fields.groupBy("function").agg(
        F.count(F.lit(1)).alias("invocations"),
        F.count("init").alias("cold_starts"),
        F.avg("init").alias("mean_init_ms"),
        F.max("init").alias("max_init_ms"),
        F.avg("duration").alias("mean_duration_ms"),
        F.avg(pct).alias("mean_memory_pct"),
        F.max(pct).alias("max_memory_pct"))


def correlate(records: DataFrame) -> DataFrame:
    """Each trace across services: span, ordered service path and error flag.

    A first aggregation per (trace, service) keeps the second small: one
    entry per service a trace touched.
    """
    rows = records.filter(F.col("trace_id").isNotNull() & F.col("event_time").isNotNull())
    per_service = rows.groupBy("trace_id", "service").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_time").alias("t0"),
        F.max("event_time").alias("t1"),
        F.max(F.col("level") == "ERROR").alias("err"))
    per_trace = per_service.groupBy("trace_id").agg(
        F.sum("n").alias("records"), F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
        F.array_sort(F.collect_list(F.when(F.col("service").isNotNull(),
                                           F.struct("t0", "service")))).alias("_path"),
        F.coalesce(F.max("err"), F.lit(False)).alias("has_error"))
    span = F.floor((F.unix_micros("last_time") - F.unix_micros("first_time")) / 1000).cast("long")
    return per_trace.select(
        "trace_id", "records", "first_time", "last_time", span.alias("span_ms"),
        F.transform("_path", lambda x: x["service"]).alias("services"), "has_error")


def service_calls(records: DataFrame) -> DataFrame:
    """Which service calls which, read from traces.

    The services of a trace, in order of their first record (ties by name), call
    one another in turn.  ``calls`` counts traces, ``errors`` those in which the
    called service logged an error.  Records are first reduced to one row per
    trace and service, so only a trace's services are put in order.
    """
    seen = (records.where(F.col("trace_id").isNotNull() & F.col("event_time").isNotNull() & F.col("service").isNotNull())
            .groupBy("trace_id", "service").agg(
                F.min("event_time").alias("at"), F.coalesce(F.bool_or(F.col("level") == "ERROR"), F.lit(False)).alias("failed")))
    before = Window.partitionBy("trace_id").orderBy("at", "service")
    steps = seen.select(F.lag("service").over(before).alias("caller"), F.col("service").alias("callee"), "failed",
                        (F.unix_micros("at") - F.unix_micros(F.lag("at").over(before))).alias("delay"))
    return steps.where(F.col("caller").isNotNull()).groupBy("caller", "callee").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("failed").alias("errors"), (F.avg("delay") / 1000).alias("mean_delay_ms"))


def errors_by_hour(records: DataFrame) -> DataFrame:
    """Errors of each service in the hour up to and including ``ts``, with the
    most frequent message (ties: the first by code points)."""
    end = F.date_trunc("hour", F.col("event_time") - F.expr("INTERVAL 1 MICROSECOND")) + F.expr("INTERVAL 1 HOUR")
    errors = records.where((F.col("level") == "ERROR") & F.col("event_time").isNotNull() & F.col("service").isNotNull())
    counts = errors.groupBy("service", end.alias("ts"), "message").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("message").isNotNull(), F.struct((-F.col("n")).alias("n"), "message")))
    return counts.groupBy("service", "ts").agg(F.sum("n").alias("log_errors"), top["message"].alias("top_message"))


def lines_of_users(lines: DataFrame, users: list[str]) -> DataFrame:
    """``stream``, ``seq`` and ``user_id`` of each line of the records that name
    one of ``users``, stack-trace lines included."""
    # A record that doesn't hold an id as text can name it only by a JSON escape.
    named = F.contains("record", F.lit("\\u"))
    for user in users:
        named = named | F.contains("record", F.lit(user))
    records = materialize(merge_multiline(lines).where(named), "records-of-users")
    found = parse_records(records).parsed.where(F.col("user_id").isin(users)).select("stream", "first_seq", "user_id")
    return found.join(records, ["stream", "first_seq"]).select(
        "stream", F.explode(F.sequence("first_seq", "last_seq")).alias("seq"), "user_id")


def embedded_metrics(lines: DataFrame) -> DataFrame:
    """One sample per (dimension set, metric) declared in a record's ``_metrics`` block."""
    objs = distinct_lines(lines).select(
        "stream", "seq", F.expr("try_cast(try_parse_json(message) as map<string, variant>)").alias("m"))
    objs = objs.filter(F.col("m").isNotNull() & F.map_contains_key("m", "_metrics"))
    decl = objs.select(
        "stream", "seq", "m",
        F.expr("try_variant_get(m['_metrics'], '$.namespace', 'string')").alias("namespace"),
        F.expr("try_variant_get(m['_metrics'], '$.dimensions', 'array<array<string>>')").alias("dims"),
        F.expr("try_variant_get(m['_metrics'], '$.metrics', 'array<struct<name:string,unit:string>>')")
        .alias("metrics"))
    exploded = (decl.select("stream", "seq", "m", "namespace", F.explode("dims").alias("dimset"),
                            "metrics")
                .select("stream", "seq", "m", "namespace", "dimset",
                        F.explode("metrics").alias("metric")))
    mv = F.expr("m[metric.name]")
    kind = F.schema_of_variant(mv)
    is_num = kind.isin("BIGINT", "DOUBLE", "INT", "SMALLINT", "TINYINT", "FLOAT") | kind.startswith("DECIMAL")
    present = F.forall("dimset", lambda f: F.map_contains_key(F.col("m"), f))
    out = exploded.filter(present & F.coalesce(is_num, F.lit(False)))
    return out.select(
        "stream", "seq", "namespace", F.col("metric.name").alias("metric"),
        F.col("metric.unit").alias("unit"),
        F.map_from_arrays("dimset", F.transform(
            "dimset", lambda f: F.col("m")[f].cast("string"))).alias("dimensions"),
        mv.cast("double").alias("value"),
        F.timestamp_millis(F.expr("try_cast(m['timestamp'] as bigint)")).alias("ts"))


def metric_filters(records: DataFrame) -> DataFrame:
    """Per-minute samples from two filters: error count and checkout duration."""
    rows = records.filter((F.col("layout") == "json") & F.col("event_time").isNotNull())
    minute = F.date_trunc("minute", "event_time")
    errors = rows.filter(F.col("level") == "ERROR").select(
        F.lit("error_count").alias("metric"), "service", minute.alias("minute"),
        F.lit(1.0).alias("worth"))
    checkout = rows.filter((F.col("action") == "checkout") & F.col("duration_ms").isNotNull()).select(
        F.lit("checkout_duration").alias("metric"), "service", minute.alias("minute"),
        F.col("duration_ms").cast("double").alias("worth"))
    return (errors.unionByName(checkout).groupBy("metric", "service", "minute")
            .agg(F.count(F.lit(1)).alias("samples"), F.sum("worth").alias("total")))


# Personal data and secrets, replaced in this order.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
IPV4_PATTERN = r"(?<![0-9.])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![0-9.])"
SECRET_PATTERN = r"(api_key=|password=)\S+"


def redact(df: DataFrame, text_col: str) -> DataFrame:
    """Replace and count e-mail addresses, IPv4 addresses and secrets."""
    t0 = F.col(text_col)
    t1 = F.regexp_replace(t0, EMAIL_PATTERN, "[EMAIL]")
    t2 = F.regexp_replace(t1, IPV4_PATTERN, "[IP]")
    t3 = F.regexp_replace(t2, SECRET_PATTERN, "$1[SECRET]")
    return df.select(
        "*", t3.alias("redacted"),
        F.regexp_count(t0, F.lit(EMAIL_PATTERN)).cast("int").alias("emails"),
        F.regexp_count(t1, F.lit(IPV4_PATTERN)).cast("int").alias("ips"),
        F.regexp_count(t2, F.lit(SECRET_PATTERN)).cast("int").alias("secrets"))


def retention_tiers(lines: DataFrame, as_of: str, expire_service: str = "ci-controller",
                    expire_days: int = 30) -> DataFrame:
    """Expire or tier lines by service and age (30 and 90 days)."""
    age = F.lit(as_of).cast("timestamp") - F.col("ingestion_time")

    def days(n: int) -> Column:
        return F.expr(f"INTERVAL {n} DAYS")

    service = service_of(F.col("stream"))
    tier = (F.when((service == expire_service) & (age >= days(expire_days)), "expired")
            .when(age >= days(90), "archive").when(age >= days(30), "infrequent")
            .otherwise("standard"))
    return (lines.select(service.alias("service"), tier.alias("tier"),
                         F.octet_length("message").alias("b"))
            .groupBy("service", "tier")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("b").cast("long").alias("bytes")))


def period_stats(records: DataFrame) -> DataFrame:
    """Hourly duration statistics per service, with an interpolated p99."""
    rows = records.filter(F.col("service").isNotNull() & F.col("event_time").isNotNull()
                          & F.col("duration_ms").isNotNull())
    d = F.col("duration_ms").cast("double")
    return rows.groupBy("service", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"), F.sum(d).alias("sum"), F.avg(d).alias("avg"),
        F.min(d).alias("min"), F.max(d).alias("max"), F.percentile(d, 0.99).alias("p99"))


def parse_template(text: Column, template: str, names: list[str]) -> Column:
    """Fields captured by ``*`` in a template (the rest matches literally),
    as a struct of ``names``; NULL fields where the template does not match."""
    import re
    parts = [re.escape(p) for p in template.split("*")]
    pattern = "^" + "(.*?)".join(parts) + "$"
    ok = text.rlike(pattern)
    return F.struct(*[F.when(ok, F.regexp_extract(text, pattern, i + 1)).alias(n)
                      for i, n in enumerate(names)])


def key_values(text: Column, pair_sep: str = " ", kv_sep: str = "=") -> Column:
    """``key=value`` pairs of a line as a map (later keys win)."""
    import re
    pat = rf"([^{re.escape(pair_sep)}{re.escape(kv_sep)}]+){re.escape(kv_sep)}([^{re.escape(pair_sep)}]*)"
    pairs = F.regexp_extract_all(text, F.lit(pat), 0)
    entries = F.transform(pairs, lambda p: F.struct(
        F.substring_index(p, kv_sep, 1).alias("key"),
        F.regexp_replace(p, rf"^[^{re.escape(kv_sep)}]*{re.escape(kv_sep)}", "").alias("value")))
    # Keep the last entry of a repeated key (map keys must be unique).
    rev = F.reverse(entries)
    keys = F.transform(rev, lambda e: e["key"])
    uniq = F.filter(rev, lambda e, i: ~F.array_contains(F.slice(keys, 1, i), e["key"]))
    return F.map_from_entries(F.reverse(uniq))


def bin_stats(df: DataFrame, ts: str, size: str, by: list[str], value: str,
              percentiles: tuple[float, ...] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Count, average, maximum and interpolated percentiles per time bin."""
    v = F.col(value).cast("double")
    return df.groupBy(F.window(ts, size).start.alias("bin"), *by).agg(
        F.count(F.lit(1)).alias("count"), F.avg(v).alias("avg"), F.max(v).alias("max"),
        *[F.percentile(v, p).alias(f"p{int(round(p * 100))}") for p in percentiles])


def metric_filter(records: DataFrame, name: str, predicate: Column, worth: Column | float,
                  ts: str, by: list[str], period: str = "1 minute") -> DataFrame:
    """A metric filter: records matching ``predicate`` become samples worth
    1 (or a field's value), summed per period and dimensions; rows whose
    worth is NULL are skipped."""
    w = worth if isinstance(worth, Column) else F.lit(float(worth))
    rows = records.filter(F.coalesce(predicate, F.lit(False)) & F.col(ts).isNotNull()).select(
        *by, F.window(ts, period).start.alias("period_start"), w.cast("double").alias("_w"))
    return (rows.filter(F.col("_w").isNotNull()).groupBy(*by, "period_start")
            .agg(F.count(F.lit(1)).alias("samples"), F.sum("_w").alias("total"))
            .withColumn("metric", F.lit(name)))
