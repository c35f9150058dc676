"""Access-policy evaluation, credential expiry and version drift audits.

Policies and expected versions are small configuration; they are compiled
into column expressions (or an exploded literal array), so requests and
inventories are checked in one pass without joining every row to every rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATEMENT = ["sid", "effect", "principal", "action", "resource", "condition_key", "condition_value"]


def wildcard(col: Column, pattern: str) -> Column:
    """``*`` matches any text, everything else literally (case-sensitive)."""
    esc = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_").replace("*", "%")
    return col.like(esc)


def statement_matches(st: dict) -> Column:
    cond = F.lit(True)
    for field in ("principal", "action", "resource"):
        pats = st.get(field, ["*"])
        pats = [pats] if isinstance(pats, str) else pats
        any_pat = F.lit(False)
        for p in pats:
            any_pat = any_pat | wildcard(F.col(field), p)
        cond = cond & any_pat
    for key, value in st.get("conditions", {}).items():
        cond = cond & (F.col("context")[key] == F.lit(value))
    return F.coalesce(cond, F.lit(False))


def audit_access(requests: DataFrame, statements: list[dict]) -> DataFrame:
    """Label each request: an explicit deny wins, then an allow; otherwise
    the implicit deny.  Requests carry ``principal, action, resource`` and a
    ``context`` map for equality conditions."""
    deny = F.lit(False)
    allow = F.lit(False)
    sids = []
    for st in statements:
        m = statement_matches(st)
        if st["effect"].lower() == "deny":
            deny = deny | m
        else:
            allow = allow | m
        sids.append(F.when(m, F.lit(st.get("sid", ""))))
    decision = F.when(deny, "explicit_deny").when(allow, "allow").otherwise("implicit_deny")
    return requests.withColumn("decision", decision).withColumn(
        "matched", F.filter(F.array(*sids), lambda s: s.isNotNull()))


def _like(pattern: str) -> str:
    """SQL that makes a LIKE pattern of a pattern whose only wildcard is ``*``."""
    return f"replace(replace(replace(replace({pattern}, '!', '!!'), '%', '!%'), '_', '!_'), '*', '%')"


def _matches(requests: DataFrame, statements: DataFrame) -> DataFrame:
    """``request_id`` and ``statement`` for each statement that matches a request.

    A statement is found by its principal, or where that holds a wildcard by the
    fixed beginning of its resource.  So a request meets few statements, not all.
    """
    named = ~F.contains("principal", F.lit("*"))
    beginning = F.substring_index("resource", "*", 1)
    rules = statements.distinct().select(
        F.struct(*STATEMENT).alias("statement"),
        *[F.expr(_like(c)).alias(f"{c}_like") for c in ("principal", "action", "resource")],
        F.when(named, F.concat(F.lit("p"), "principal")).otherwise(F.concat(F.lit("r"), beginning)).alias("key"))
    lengths = [r[0] for r in statements.where(~named).select(F.length(beginning)).distinct().collect()]
    keys = F.array(F.concat(F.lit("p"), "principal"),
                   *[F.concat(F.lit("r"), F.left("resource", F.lit(n))) for n in sorted(lengths)])
    met = requests.select("request_id", "principal", "action", "resource", "context",
                          F.explode(F.array_distinct(keys)).alias("key")).join(rules, "key")
    fits = [F.expr(f"{c} LIKE {c}_like ESCAPE '!'") for c in ("principal", "action", "resource")]
    condition = F.col("statement.condition_key")
    holds = condition.isNull() | (F.col("context")[condition] == F.col("statement.condition_value"))
    return met.where(fits[0] & fits[1] & fits[2] & holds).select("request_id", "statement")


def audit_requests(requests: DataFrame, statements: DataFrame) -> DataFrame:
    """Label each request by a table of policy statements.

    A request is an ``explicit_deny`` if any Deny statement matches, else an
    ``allow`` if an Allow statement does, else an ``implicit_deny``; ``matched``
    lists the ids of all matching statements.  A statement matches if its
    principal, action and resource do (``*`` stands for any text, everything else
    for itself) and the request's context holds its condition's value, if it has
    a condition.  A condition without a value never holds.
    """
    once = requests.dropDuplicates(["request_id"])
    found = _matches(once, statements).groupBy("request_id").agg(
        F.bool_or(F.lower("statement.effect") == "deny").alias("denied"),
        F.sort_array(F.collect_set("statement.sid")).alias("matched"))
    decision = F.when(F.col("denied"), "explicit_deny").when(~F.col("denied"), "allow").otherwise("implicit_deny")
    return once.join(found, "request_id", "left").select(
        "request_id", "principal", "action", "resource", decision.alias("decision"),
        F.coalesce("matched", F.array().cast("array<string>")).alias("matched"))


def permission_use(requests: DataFrame, statements: DataFrame) -> DataFrame:
    """How many requests each Allow statement allowed, and how many need it.

    A request needs a statement if no other one allows it.  Requests that a Deny
    statement matches count for none.  Statements without any use stay, with zeros.
    """
    permissions = statements.where(F.lower("effect") == "allow").distinct()
    request = Window.partitionBy("request_id")
    denies = F.lower("statement.effect") == "deny"
    used = (_matches(requests.dropDuplicates(["request_id"]), statements)
            .select("statement", F.bool_or(denies).over(request).alias("denied"), F.count(F.lit(1)).over(request).alias("n"))
            .where(~F.col("denied")).groupBy("statement")
            .agg(F.count(F.lit(1)).alias("allowed"), F.count_if(F.col("n") == 1).alias("needed")))
    columns = [c for c in STATEMENT if c != "effect"]
    every = used.select("statement.*", "allowed", "needed").unionByName(
        permissions.select(*STATEMENT, F.lit(0).alias("allowed"), F.lit(0).alias("needed")))
    return every.groupBy(*STATEMENT).agg(F.sum("allowed").alias("allowed"), F.sum("needed").alias("needed")).select(
        *columns, "allowed", "needed")


def expiry_audit(inventory: DataFrame, as_of: str, max_age_days: int = 90,
                 renew_before_days: int = 30) -> DataFrame:
    """Access keys at least ``max_age_days`` old; certificates expiring
    within ``renew_before_days`` (or already expired)."""
    now = F.lit(as_of).cast("timestamp")
    age = F.datediff(now, F.col("created_at"))
    left = F.datediff(F.col("expires_at"), now)
    finding = (F.when((F.col("kind") == "key") & (age >= max_age_days), "rotate_key")
               .when((F.col("kind") == "certificate") & (left < 0), "certificate_expired")
               .when((F.col("kind") == "certificate") & (left <= renew_before_days),
                     "renew_certificate"))
    return (inventory.withColumn("age_days", age).withColumn("days_left", left)
            .withColumn("finding", finding).filter(F.col("finding").isNotNull()))


def version_drift(installed: DataFrame, expected: list[tuple[str, str]]) -> DataFrame:
    """Per host and expected plugin: MISSING, VERSION MISMATCH or OK.

    Blank plugin names or versions are skipped on both sides; versions are
    compared as text.  The expected list is exploded per host, so the grid
    is hosts x expected plugins with no join of the inventory to itself.
    """
    exp = [(p.strip(), v.strip()) for p, v in expected if p and p.strip() and v and v.strip()]
    inst = installed.filter((F.trim("plugin") != "") & (F.trim("version") != "")).select(
        "host", F.trim("plugin").alias("plugin"), F.trim("version").alias("installed"))
    hosts = installed.select("host").distinct()
    grid = hosts.select("host", F.explode(F.array(*[
        F.struct(F.lit(p).alias("plugin"), F.lit(v).alias("expected")) for p, v in exp])).alias("e"))
    grid = grid.select("host", "e.plugin", "e.expected")
    have = inst.groupBy("host", "plugin").agg(F.max("installed").alias("installed"))
    j = grid.join(have, ["host", "plugin"], "left")
    status = (F.when(F.col("installed").isNull(), "MISSING")
              .when(F.col("installed") != F.col("expected"), "VERSION MISMATCH").otherwise("OK"))
    return j.withColumn("status", status)
