"""Column builders for customer features and score post-processing.

All are native Spark expressions (no Python UDFs), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bmi(weight: Column, height: Column) -> Column:
    """weight / height squared; NULL for a NULL input or zero height."""
    return F.try_divide(weight, height * height)


def risk_category(age: Column, income: Column, credit: Column) -> Column:
    """+1 age under 25 or over 65, +2 income under 30,000, +3 credit under
    600; high from 4, medium from 2, else low; unknown if any input is NULL."""
    score = (F.when((age < 25) | (age > 65), 1).otherwise(0)
             + F.when(income < 30000, 2).otherwise(0)
             + F.when(credit < 600, 3).otherwise(0))
    return (F.when(age.isNull() | income.isNull() | credit.isNull(), "unknown")
            .when(score >= 4, "high").when(score >= 2, "medium").otherwise("low"))


def volatility(prices: Column) -> Column:
    """Population standard deviation of log returns between consecutive
    prices; 0.0 for NULL or fewer than two prices; NULL if a price is not
    positive (or missing)."""
    n = F.size(prices)
    rets = F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                       lambda i: F.log(F.try_element_at(prices, i) / F.try_element_at(prices, i - 1)))
    m = F.aggregate(rets, F.lit(0.0), lambda acc, x: acc + x) / (n - 1)
    var = F.aggregate(rets, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m)) / (n - 1)
    bad = F.exists(prices, lambda x: x.isNull() | (x <= 0))
    return (F.when(prices.isNull() | (n < 2), F.lit(0.0)).when(bad, F.lit(None).cast("double"))
            .otherwise(F.sqrt(var)))


# Characters that are neither Unicode letters, Unicode digits nor white space.
SPECIAL_CHAR = r"(?U)[^\p{L}\p{N}\s]"


def special_char_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(SPECIAL_CHAR)), F.lit(0)).cast("int")


def confidence(p: Column) -> Column:
    """high beyond 0.8 / 0.2, medium beyond 0.65 / 0.35, else low."""
    return (F.when(p.isNull(), "unknown").when((p > 0.8) | (p < 0.2), "high")
            .when((p > 0.65) | (p < 0.35), "medium").otherwise("low"))


def weighted_error(prediction: Column, label: Column, weight: Column | float = 1.0) -> Column:
    w = weight if isinstance(weight, Column) else F.lit(float(weight))
    return F.when(prediction.isNull() | label.isNull(), F.lit(0.0)).otherwise(
        F.abs(prediction - label) * w)


def ensemble(a: Column, b: Column, wa: float = 0.4, wb: float = 0.6) -> Column:
    """Weighted positive probability; 0.5 if either input is NULL."""
    return F.when(a.isNull() | b.isNull(), F.lit(0.5)).otherwise(a * wa + b * wb)


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))
