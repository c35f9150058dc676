"""Web-server access logs: parsing raw lines and the request reports on them.

Raw lines come in two layouts: the combined text format with upstream
fields, and one JSON object per line.  Parsing is a pure projection (no
shuffle); reports are grouped aggregates with map-side partial aggregation,
and top-k reports use ``orderBy().limit()`` so Spark plans a distributed
take-ordered instead of a global sort.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslake.operators.ordered import positions

# Text layout: addr - - [time] "request" status bytes "referer" "agent"
# rt=<s> ua="<upstreams>" us="<statuses>" urt="<times>" rid=<id>
ACCESS_TEXT_PATTERN = (
    r'^(\S+) - - \[([^\]]*)\] "([^"]*)" (\d+) (\d+) "([^"]*)" "([^"]*)" '
    r'rt=(\S+) ua="([^"]*)" us="([^"]*)" urt="([^"]*)" rid=(\S*)$'
)
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

_JSON_FIELDS = [
    "time_local", "remote_addr", "request", "status", "body_bytes_sent",
    "request_time", "upstream_addr", "upstream_status", "upstream_response_time",
    "http_referer", "http_user_agent", "request_id",
]
ACCESS_JSON_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in _JSON_FIELDS])

PARSED_COLUMNS = [
    "host", "file", "line_no", "format", "time", "remote_addr", "method", "path",
    "protocol", "status", "body_bytes", "request_time", "upstream_addr",
    "upstream_status", "upstream_response_time", "referer", "user_agent", "request_id",
]


class Parsed(NamedTuple):
    parsed: DataFrame
    rejected: DataFrame
    shared: DataFrame | None = None


def _dash_null(c: Column) -> Column:
    return F.when(c == F.lit("-"), F.lit(None).cast("string")).otherwise(c)


def parse_access_log(lines: DataFrame, line_col: str = "line", persist: bool = False) -> Parsed:
    """Typed request rows from raw access lines; unparsed lines set aside.

    A line parses when it matches the text layout or is a JSON object, its
    time reads as ``dd/MMM/yyyy:HH:mm:ss Z``, its request splits on single
    spaces into exactly method, path and protocol, and it has a status.
    ``-`` becomes NULL in upstream and referer fields; text is kept as is.
    """
    line = F.col(line_col)
    is_json = F.startswith(F.ltrim(line), F.lit("{"))

    def rx(i: int) -> Column:
        return F.regexp_extract(line, ACCESS_TEXT_PATTERN, i)

    text_ok = line.rlike(ACCESS_TEXT_PATTERN)
    js = F.from_json(line, ACCESS_JSON_SCHEMA)

    def pick(json_field: str, group: int) -> Column:
        return F.when(is_json, js[json_field]).when(text_ok, rx(group))

    fields = lines.select(
        "*",
        F.when(is_json, F.lit("json")).otherwise(F.lit("text")).alias("format"),
        pick("time_local", 2).alias("_time_text"),
        pick("remote_addr", 1).alias("remote_addr"),
        pick("request", 3).alias("_request"),
        pick("status", 4).alias("_status"),
        pick("body_bytes_sent", 5).alias("_bytes"),
        pick("request_time", 8).alias("_rt"),
        pick("upstream_addr", 9).alias("_ua"),
        pick("upstream_status", 10).alias("_us"),
        pick("upstream_response_time", 11).alias("_urt"),
        pick("http_referer", 6).alias("_referer"),
        pick("http_user_agent", 7).alias("user_agent"),
        pick("request_id", 12).alias("request_id"),
    )
    parts = F.split(F.col("_request"), " ", -1)
    typed = fields.select(
        "*",
        F.try_to_timestamp(F.col("_time_text"), F.lit(ACCESS_TIME_FORMAT)).alias("time"),
        F.when(F.size(parts) == 3, parts[0]).alias("method"),
        F.when(F.size(parts) == 3, parts[1]).alias("path"),
        F.when(F.size(parts) == 3, parts[2]).alias("protocol"),
        F.expr("try_cast(_status as int)").alias("status"),
        F.expr("try_cast(_bytes as bigint)").alias("body_bytes"),
        F.expr("try_cast(_rt as double)").alias("request_time"),
        _dash_null(F.col("_ua")).alias("upstream_addr"),
        _dash_null(F.col("_us")).alias("upstream_status"),
        _dash_null(F.col("_urt")).alias("upstream_response_time"),
        _dash_null(F.col("_referer")).alias("referer"),
    )
    if persist:
        # Both outputs are written by the caller: parse each line once.
        typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    ok = (F.col("time").isNotNull() & F.col("method").isNotNull()
          & F.col("status").isNotNull())
    keys = [c for c in ("host", "file", "line_no") if c in lines.columns]
    parsed = typed.filter(ok).select(*[c for c in PARSED_COLUMNS if c in typed.columns])
    rejected = typed.filter(~F.coalesce(ok, F.lit(False))).select(
        *keys, F.col(line_col).alias("raw_line"))
    return Parsed(parsed, rejected, typed if persist else None)


def endpoint(path: Column) -> Column:
    """The path up to, not including, the first ``?``."""
    return F.substring_index(path, "?", 1)


def with_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number an already small (limited) result 1..n in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_endpoints(requests: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most requested endpoints with mean time and 5xx share."""
    agg = (requests.groupBy(endpoint(F.col("path")).alias("endpoint"))
           .agg(F.count(F.lit(1)).alias("requests"),
                F.avg("request_time").alias("mean_request_time"),
                F.avg(F.when(F.col("status") >= 500, 1.0).otherwise(0.0)).alias("error_share")))
    order = [F.col("requests").desc(), F.col("endpoint").asc()]
    top = agg.orderBy(*order).limit(n)
    return with_rank(top, order).select(
        F.col("rank").cast("int"), "endpoint", "requests", "mean_request_time", "error_share")


def slowest_requests(requests: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` slowest requests with host, file and line of the log."""
    order = [F.col("request_time").desc_nulls_last(), F.col("host").asc(),
             F.col("file").asc(), F.col("line_no").asc()]
    top = requests.select("host", "file", "line_no", "time", "path", "status",
                          "request_time").orderBy(*order).limit(n)
    return with_rank(top, order).select(
        F.col("rank").cast("int"), "host", "file", "line_no", "time", "path", "status",
        "request_time")


# Upper bounds of the latency histogram, in seconds, as written in the le label.
LATENCY_BOUNDS = ["0.05", "0.1", "0.25", "0.5", "1", "2.5", "5", "+Inf"]


def latency_histogram(requests: DataFrame, by: str = "host",
                      bounds: list[str] = LATENCY_BOUNDS) -> DataFrame:
    """Cumulative ``le`` buckets per group with the group's sum and count.

    One pass computes every bucket as a conditional count; the wide row is
    then unpivoted, so the data is scanned and shuffled once.
    """
    rt = F.col("request_time")
    aggs = []
    for i, b in enumerate(bounds):
        cond = F.lit(True) if b == "+Inf" else (rt <= F.lit(float(b)))
        aggs.append(F.count_if(cond).alias(f"b{i}"))
    wide = requests.groupBy(by).agg(
        F.sum(rt).alias("sum_seconds"), F.count(F.lit(1)).alias("total"), *aggs)
    pairs = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"b{i}").alias("cumulative"))
                      for i, b in enumerate(bounds)])
    return (wide.select(by, "sum_seconds", "total", F.inline(pairs))
            .select(by, "le", "cumulative", "sum_seconds", "total"))


def apdex(requests: DataFrame, by: list[Column], t: float = 0.5) -> DataFrame:
    """Apdex = (satisfied + tolerating / 2) / requests with target ``t``."""
    rt = F.col("request_time")
    out = requests.groupBy(*by).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(rt <= t).alias("satisfied"),
        F.count_if((rt > t) & (rt <= 4 * t)).alias("tolerating"))
    return out.withColumn(
        "apdex", (F.col("satisfied") + F.col("tolerating") / 2.0) / F.col("requests"))


def rate_limit_violations(requests: DataFrame, rate_per_hour: int = 30, burst: int = 20,
                          window: str = "1 hour") -> DataFrame:
    """Clients whose request count in an epoch-aligned window exceeds rate + burst."""
    limit = rate_per_hour + burst
    counted = (requests.groupBy("remote_addr", F.window("time", window).start.alias("window_start"))
               .agg(F.count(F.lit(1)).alias("requests")))
    return (counted.filter(F.col("requests") > limit)
            .withColumn("excess", F.col("requests") - F.lit(limit)))


# IPv4 networks and their tags; the longest matching prefix wins.
NETWORK_TAGS = [
    ("10.0.0.0/8", "internal"),
    ("10.50.0.0/16", "vpn"),
    ("198.51.100.0/24", "partner-nat"),
    ("203.0.113.0/24", "public-test"),
]


def ipv4_to_long(addr: Column) -> Column:
    """A dotted IPv4 address as a number; NULL for anything else."""
    pat = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"
    octets = [F.regexp_extract(addr, pat, i).cast("long") for i in range(1, 5)]
    valid = addr.rlike(pat)
    for o in octets:
        valid = valid & (o <= 255)
    value = (octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3])
    return F.when(valid, value)


def cidr_tag(addr: Column, networks: list[tuple[str, str]] = NETWORK_TAGS,
             default: str = "external") -> Column:
    """Tag of the longest network prefix holding ``addr``.

    The rule list is configuration (a handful of networks), so it compiles
    into one CASE expression tried from the longest prefix down, which stays
    inside whole-stage code generation and needs no join.
    """
    ip = ipv4_to_long(addr)
    rules = []
    for cidr, tag in networks:
        net, plen = cidr.split("/")
        a, b, c, d = (int(x) for x in net.split("."))
        base = (a << 24) | (b << 16) | (c << 8) | d
        size = 1 << (32 - int(plen))
        rules.append((int(plen), base - base % size, size, tag))
    rules.sort(key=lambda r: -r[0])
    expr = None
    for _, base, size, tag in rules:
        cond = (ip >= F.lit(base)) & (ip < F.lit(base + size))
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def network_tag_counts(requests: DataFrame) -> DataFrame:
    tagged = requests.select(cidr_tag(F.col("remote_addr")).alias("tag"), "remote_addr")
    return tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("requests"),
                                     F.count_distinct("remote_addr").alias("clients"))


# Ordered user-agent rules: an exact value first, then the first regex found
# anywhere in the agent; anything else (and NULL) is "other".
AGENT_EXACT = [("curl/8.4.0", "tool")]
AGENT_PATTERNS = [
    ("(?i)bot|crawler", "bot"),
    ("okhttp", "app"),
    ("Mobile|Android", "mobile"),
    ("^Mozilla", "browser"),
]


def classify(col: Column, exact: list[tuple[str, str]], patterns: list[tuple[str, str]],
             default: str) -> Column:
    """Map a value by an ordered rule table: exact matches, then regexes."""
    expr = None
    for value, label in exact:
        cond = col == F.lit(value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    for pattern, label in patterns:
        cond = col.rlike(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))


def agent_classes(requests: DataFrame) -> DataFrame:
    c = classify(F.col("user_agent"), AGENT_EXACT, AGENT_PATTERNS, "other")
    return (requests.select(c.alias("class"), "user_agent").groupBy("class")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("user_agent").alias("agents")))


def request_shape(method: Column, path: Column) -> Column:
    """Method and path without query string, digit runs replaced by ``{n}``."""
    return F.concat(method, F.lit(" "), F.regexp_replace(endpoint(path), "[0-9]+", "{n}"))


def request_insights(requests: DataFrame, n: int = 20) -> DataFrame:
    """Shapes in the top ``n`` by count or by longest single request."""
    shapes = (requests.groupBy(request_shape(F.col("method"), F.col("path")).alias("shape"))
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.avg("request_time").alias("mean_request_time"),
                   F.max("request_time").alias("max_request_time")))
    # Ranks over all shapes without a single-partition window.
    ranked = positions(positions(shapes, [], [F.col("requests").desc(), F.col("shape").asc()],
                                 "rank_by_count"),
                       [], [F.col("max_request_time").desc_nulls_last(), F.col("shape").asc()],
                       "rank_by_time")
    return ranked.filter((F.col("rank_by_count") <= n) | (F.col("rank_by_time") <= n)).select(
        "shape", "requests", "mean_request_time", "max_request_time",
        F.col("rank_by_count").cast("int"), F.col("rank_by_time").cast("int"))


# Status classes counted per hour, as (column, lowest, highest) status.
STATUS_CLASSES = [("s2xx", 200, 299), ("s3xx", 300, 399), ("s4xx", 400, 499), ("s5xx", 500, 599)]


def hourly_status_pivot(requests: DataFrame) -> DataFrame:
    """One row per hour with a request count per status class.

    The pivot values are fixed, so each is a conditional count in a single
    aggregation rather than a ``pivot`` that first collects distinct values.
    """
    s = F.col("status")
    return requests.groupBy(F.date_trunc("hour", "time").alias("hour")).agg(
        *[F.count_if((s >= lo) & (s <= hi)).alias(name) for name, lo, hi in STATUS_CLASSES])


def unpivot_status(pivoted: DataFrame) -> DataFrame:
    """The reverse of :func:`hourly_status_pivot`: one (hour, class, count) row per column."""
    return pivoted.unpivot("hour", [c for c, _, _ in STATUS_CLASSES], "class", "count")


def load_test_summary(results: DataFrame, limit_ms: float = 2000.0) -> DataFrame:
    """Per run: samples, mean of the elapsed field and pass/fail against ``limit_ms``."""
    return (results.groupBy("run")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.avg(F.col("elapsed").cast("double")).alias("mean_elapsed_ms"))
            .withColumn("passed", F.col("mean_elapsed_ms") <= F.lit(float(limit_ms))))


def upstream_report(requests: DataFrame) -> DataFrame:
    """Tries, failures, retries and mean response time per upstream server.

    A request lists the servers tried in order, and their statuses and times at
    the same places.  A place without an address is no try; a status or time that
    is missing or no number is unknown.
    """
    def entries(column: str) -> Column:
        return F.transform(F.split(column, ","), lambda x: F.trim(x, F.lit(" \t\n\v\f\r")))

    tried = F.transform(entries("upstream_addr"), lambda address, i: F.struct(
        address.alias("upstream"), F.get(F.col("statuses"), i).try_cast("int").alias("status"),
        F.get(F.col("times"), i).try_cast("double").alias("seconds")))
    lists = requests.where(F.col("upstream_addr").isNotNull()).select(
        "upstream_addr", entries("upstream_status").alias("statuses"), entries("upstream_response_time").alias("times"))
    tries = lists.select(F.filter(tried, lambda x: ~x["upstream"].isin("", "-")).alias("tries")).select(
        F.size("tries").alias("n"), F.posexplode("tries").alias("place", "try"))
    seconds = F.when(~F.isnan("try.seconds") & (F.abs("try.seconds") != float("inf")), F.col("try.seconds"))
    return tries.groupBy("try.upstream").agg(
        F.count("n").alias("tries"), F.count_if(F.col("try.status").between(500, 599)).alias("failures"),
        F.count_if(F.col("place") < F.col("n") - 1).alias("retried"), F.avg(seconds).alias("mean_response_time"))
