"""Sign-up validation, normalisation, masking and repeat detection.

Validation rules run in a fixed order and the first failure wins.  Patterns
are anchored with ``\\A`` and ``\\z`` so a trailing newline is a character,
not a line end, and white space is trimmed by Unicode rules.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USERNAME_PATTERN = r"\A[a-zA-Z0-9]{3,20}\z"
EMAIL_PATTERN = r"\A[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"
MIN_AGE_YEARS = 13


def trim_space(c: Column) -> Column:
    """Trim leading and trailing Unicode white space (not only spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def age_years(birth: Column, as_of: Column) -> Column:
    """Whole years between two times: the year difference, less one when
    ``as_of``'s day of the year comes before the birth day of the year."""
    diff = F.year(as_of) - F.year(birth)
    return (diff - F.when(F.dayofyear(as_of) < F.dayofyear(birth), 1).otherwise(0)).cast("int")


def validation_error(username: Column, email: Column, birth: Column, as_of: Column) -> Column:
    """The first failed rule, or NULL for a valid request."""
    hours = (F.unix_micros(as_of) - F.unix_micros(birth)) / 3.6e9
    return (F.when(username.isNull() | (trim_space(username) == ""), "empty_username")
            .when(email.isNull() | (trim_space(email) == ""), "empty_email")
            .when(birth.isNull(), "missing_birth_date")
            .when(~username.rlike(USERNAME_PATTERN), "invalid_username")
            .when(~email.rlike(EMAIL_PATTERN), "invalid_email")
            .when(hours / 24 / 365 < MIN_AGE_YEARS, "underage"))


class Validated(NamedTuple):
    checked: DataFrame
    users: DataFrame
    rejected: DataFrame


def validate_signups(requests: DataFrame) -> Validated:
    """One row per request id with its error; valid users normalised.

    Valid rows get the trimmed name, trimmed lower-cased e-mail and age at
    submission; rejected rows keep the raw text.  ``users`` adds an id
    derived from the request id and created/updated times (the submission).
    """
    r = requests.dropDuplicates(["request_id"])
    err = validation_error(F.col("username"), F.col("email"), F.col("birth_date"),
                           F.col("submitted_at"))
    r = r.withColumn("error", err)
    valid = F.col("error").isNull()
    checked = r.select(
        "request_id", "error",
        F.when(valid, trim_space(F.col("username"))).otherwise(F.col("username")).alias("username"),
        F.when(valid, F.lower(trim_space(F.col("email")))).otherwise(F.col("email")).alias("email"),
        F.when(valid, age_years(F.col("birth_date"), F.col("submitted_at"))).alias("age"),
        "birth_date", "submitted_at")
    users = checked.filter(F.col("error").isNull()).select(
        F.sha2(F.concat(F.lit("user:"), F.col("request_id").cast("string")), 256).substr(1, 32)
        .alias("id"), "request_id", "username", "email", "birth_date", "age",
        F.col("submitted_at").alias("created_at"), F.col("submitted_at").alias("updated_at"))
    rejected = checked.filter(F.col("error").isNotNull()).select(
        "request_id", "error", "username", "email", "birth_date", "submitted_at")
    return Validated(checked.select("request_id", "error", "username", "email", "age"),
                     users, rejected)


def mask_partial(c: Column) -> Column:
    """First character, XXXX, last character; under 3 characters all XXXX."""
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        F.length(c) < 3, F.lit("XXXX")).otherwise(
        F.concat(F.substring(c, 1, 1), F.lit("XXXX"), F.substring(c, -1, 1)))


def mask_email(c: Column) -> Column:
    """First character then XXX@XXXX.com; empty stays empty."""
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c == "", F.lit("")).otherwise(
        F.concat(F.substring(c, 1, 1), F.lit("XXX@XXXX.com")))


def mask_default_date(c: Column) -> Column:
    return F.when(c.isNotNull(), F.lit("1900-01-01 00:00:00").cast("timestamp"))


def mask_random(c: Column, low: int, high: int, seed: int = 0) -> Column:
    """A repeatable pseudo-random number in [low, high] in place of a value."""
    return F.when(c.isNotNull(), F.pmod(F.xxhash64(F.lit(seed), c), F.lit(high - low + 1)) + low)


def mask_signups(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", mask_partial(F.col("username")).alias("username"),
                           mask_email(F.col("email")).alias("email"),
                           mask_default_date(F.col("birth_date")).alias("birth_date"),
                           "submitted_at")


def repeat_signups(checked_with_times: DataFrame) -> DataFrame:
    v = checked_with_times.filter(F.col("error").isNull())
    return (v.groupBy("email").agg(
        F.count_distinct("request_id").alias("requests"),
        F.array_sort(F.collect_set("username")).alias("usernames"),
        F.min("submitted_at").alias("first_at"), F.max("submitted_at").alias("last_at"))
        .filter(F.col("requests") > 1))


def copy_non_empty(df: DataFrame, id_col: str, col: str) -> DataFrame:
    """Rows whose ``col`` is present and not the empty string."""
    return df.filter(F.col(col).isNotNull() & (F.col(col) != "")).select(id_col, col)


def mask_date_part(c: Column, keep: str = "year") -> Column:
    """Keep only the year (first of January) or year and month of a date."""
    if keep == "year":
        d = F.make_date(F.year(c), F.lit(1), F.lit(1))
    else:
        d = F.make_date(F.year(c), F.month(c), F.lit(1))
    return F.when(c.isNotNull(), d.cast("timestamp"))
