"""Personal data in texts: known forms, and identifiers found by their context.

E-mail addresses, IPv4 addresses, card numbers and phone numbers of well-known
forms are found first.  They are the seeds of a bootstrap: the two words before
a seed are a pattern, and patterns and identifiers form a graph.  In each round
a pattern scores by the share of known identifiers among all that it precedes,
and identifiers of a looser form that follow a high-scoring pattern become
known themselves, everywhere they occur.  So "reach me at 555 0199" is found if
"me at" usually precedes phone numbers.

Everything runs as DataFrame operations.  Positions count characters and ends
are exclusive.  A null text is an empty one.  Rows that repeat an id and its
text count as one for the scores, and each gets the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslake.llm.text import row_key
from opslake.session import materialize

#: Forms of the kinds, in the order in which spans at one position are listed.
#: A run of local characters is tried from its start or after a match only,
#: and repetitions don't give back, so that long runs take linear time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser forms, believed only after a pattern.
LOOSE = {
    "email": r"(?:\G|(?<![^\x20\x09-\x0D,;<>()\[\]]))[^\x20\x09-\x0D@,;<>()\[\]]++@[^\x20\x09-\x0D@,;<>()\[\]]*[A-Za-z0-9]",
    "number": r"(?<![0-9A-Za-z.+-])[0-9](?:[\x20.-]?[0-9]){5,}+(?![0-9A-Za-z])",
}
CONTEXT = 48


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right doubles."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = _digits(value)
    size = F.length(digits)
    return (F.when(kind == "ip", ~F.exists(F.split(value, r"\."), lambda x: (F.length(F.ltrim(x, F.lit("0"))) > 3)
                                           | (F.right(F.concat(F.lit("00"), x), F.lit(3)) > "255")))
            .when(kind == "card", F.when(size.between(12, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", size.between(9, 15)).otherwise(True))


def _matches(texts: DataFrame, forms: dict[str, str]) -> DataFrame:
    """All matches of each form with position and the two words before them.

    A text is split at its matches; what stands between them gives both the
    positions and the context.  Rows of one key give each match once.
    """
    def found(kind: str, form: str) -> Column:
        between = F.transform(F.split("text", form, -1), lambda x: F.struct(
            F.length(x).alias("gap"), F.right(x, F.lit(CONTEXT)).alias("before")))
        values = F.regexp_extract_all("text", F.lit(form), F.lit(0))
        # Zipped first: a lambda would split the text again for each match.
        both = F.zip_with(values, between, lambda v, b: F.struct(v.alias("value"), b.alias("at")))
        return F.transform(F.filter(both, lambda x: x["value"].isNotNull()), lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("number"), x["value"].alias("value"), x["at"].alias("at")))

    needs = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    none = F.array().cast("array<struct<kind:string,number:int,value:string,at:struct<gap:int,before:string>>>")
    every = F.concat(*[F.when(needs[k], found(k, f)).otherwise(none) if k in needs else found(k, f)
                       for k, f in forms.items()])
    rows = texts.where(F.col("text").rlike("[0-9@]")).select("key", F.explode(every).alias("m")).distinct()
    so_far = Window.partitionBy("key", "m.kind").orderBy("m.number")
    end = F.sum(F.col("m.at.gap") + F.length("m.value")).over(so_far)
    context = F.lower(F.regexp_extract("m.at.before", r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1))
    return rows.select("key", "m.kind", "m.value", (end - F.length("m.value")).alias("start"), end.alias("end"),
                       F.regexp_replace(context, r"[\x20\x09-\x0D]+", " ").alias("pattern"))


def _bootstrap(known: DataFrame, loose: DataFrame, rounds: int, confidence: float, support: int) -> DataFrame:
    """Loose identifiers (``value``, ``kind``) that trusted patterns precede."""
    seeds = known.where("pattern != ''").select("pattern", "kind", "value").distinct()
    others = loose.where("pattern != ''").select("pattern", "value", "numeric").distinct()
    accepted = None
    for _ in range(rounds):
        members = seeds if accepted is None else seeds.unionByName(
            others.join(accepted, "value").select("pattern", "kind", "value")).distinct()
        good = members.groupBy("pattern", "kind").agg(F.count("value").alias("good"))
        named = members.select("pattern", "value").unionByName(others.select("pattern", "value")).distinct()
        scored = (good.join(named.groupBy("pattern").agg(F.count("value").alias("all")), "pattern")
                  .where((F.col("good") >= support) & (F.col("good") >= confidence * F.col("all"))))
        fits = F.col("numeric") == (F.col("kind") != "email")
        accepted = materialize(
            others.join(scored, "pattern").where(fits).groupBy("value")
            .agg(F.max_by("kind", F.struct("good", "kind")).alias("kind")), "found-identifiers")
    return accepted


def find(docs: DataFrame, rounds: int = 3, confidence: float = 0.7, support: int = 5,
         id_col: str = "doc_id", text_col: str = "text", with_key: bool = False) -> DataFrame:
    """One row per document: the id, ``base`` and ``spans``, and with
    ``with_key`` also the ``key`` that tells rows of one id apart.

    Both are arrays of ``start``, ``rank``, ``kind`` and ``end`` in this order:
    ``base`` holds the well-known forms, ``spans`` also what patterns found.  A
    pattern is trusted if it precedes at least ``support`` different known
    identifiers of a kind, and these are at least the share ``confidence`` of
    all identifiers after it.
    """
    texts = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    found = materialize(_matches(texts, FORMS | {f"loose {k}": v for k, v in LOOSE.items()}), "identifiers")
    base = found.where(~F.col("kind").startswith("loose")).where(_valid(F.col("kind"), F.col("value")))
    taken = base.select("key", F.col("start").alias("from"), F.col("end").alias("to"))
    loose = (found.where(F.col("kind").startswith("loose")).alias("l")
             .join(taken.alias("t"), (F.col("l.key") == F.col("t.key")) & (F.col("start") < F.col("to"))
                   & (F.col("from") < F.col("end")), "left_anti")
             .withColumn("numeric", F.col("kind") == "loose number"))
    loose = materialize(loose.select("key", "value", "numeric", "start", "end", "pattern"), "loose-identifiers")
    new = loose.join(_bootstrap(base, loose, rounds, confidence, support), "value")
    rank = F.array_position(F.array(*map(F.lit, FORMS)), F.col("kind")).cast("int").alias("rank")
    span = F.struct("start", rank, "kind", "end")
    every = (base.select("key", span.alias("span"), F.lit(True).alias("known"))
             .unionByName(new.select("key", span.alias("span"), F.lit(False).alias("known")))
             .groupBy("key").agg(F.sort_array(F.collect_list(F.when(F.col("known"), F.col("span")))).alias("base"),
                                 F.sort_array(F.collect_list("span")).alias("spans")))
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return (docs.select(F.col(id_col), row_key(id_col, text_col).alias("key")).join(every, "key", "left")
            .select(id_col, *["key"] * with_key, F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans")))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: float) -> DataFrame:
    """``docs`` with every span that :func:`find` reports replaced by its kind,
    such as ``<EMAIL>``.  ``options`` are those of :func:`find`."""
    spans = (find(docs.select(F.col(id_col), F.col(text_col)), id_col=id_col, text_col=text_col,
                  with_key=True, **options).where(F.size("spans") > 0)
             .select("key", "spans").dropDuplicates(["key"]).select("key", F.inline("spans")))
    # Spans of different kinds may overlap, so each carries how far those before it reach.
    before = Window.partitionBy("key").orderBy("start", "rank", "kind", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(before), F.lit(0)).cast("int").alias("done")
    found = spans.select("key", "start", "rank", "kind", "end", reached).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end", "done"))).alias("spans"),
        F.max("end").cast("int").alias("last"))
    whole = docs.select(row_key(id_col, text_col).alias("key"), F.struct("*").alias("doc")).join(found, "key", "left")
    text = F.col("doc")[text_col]

    def with_gap(span: Column) -> Column:
        gap = F.substring(text, span["done"] + 1, F.greatest(F.lit(0), span["start"].cast("int") - span["done"]))
        return F.concat(gap, F.lit("<"), F.upper(span["kind"]), F.lit(">"))

    rest = F.substring(text, F.col("last") + 1, F.length(text))
    new = F.when(F.col("spans").isNull(), text).otherwise(
        F.concat(F.array_join(F.transform("spans", with_gap), ""), rest))
    return whole.select(F.col("doc").withField(f"`{text_col}`", new).alias("doc")).select("doc.*")
