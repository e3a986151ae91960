"""How likely each buyer is to stop buying, learned from what buyers did before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import CHURN_DAYS
from orderlens.operators.reports import churn_cutoff
from orderlens.plans.store import staged


def _as_of(date: Column, until: Column | None = None) -> Column:
    """What a buyer's orders say on ``date``: those before it, and whether any follows (before ``until``)."""
    day = F.col("order_date")
    before, after = day < date, day >= date
    if until is not None:
        after &= day < until
    return F.struct(
        F.count_if(before).alias("orders"), F.min(F.when(before, F.datediff(date, day))).alias("days_since"),
        (F.count_if(after) == 0).alias("churned"))


def _features(buyer: str) -> list[Column]:
    """Many orders and a recent one speak for a buyer; each matters less where the other is known."""
    orders, days = F.log(F.col(f"{buyer}.orders").cast("double")), F.log1p(F.col(f"{buyer}.days_since").cast("double"))
    return [orders, days, orders * days]


def churn_risk(orders: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Each buyer's chance of placing no completed order from the churn cutoff on, and whether it came so.

    ``orders`` are typed order rows of any status.  The chance comes from a
    logistic regression on how many completed orders a buyer had and how long
    ago the last one was.  It learns from the ``days`` days before the cutoff, as seen
    at their start, so nothing from the cutoff on is used.  Without any buyers
    by then every chance is 0.5.  Buyers without a dated order before the
    cutoff have no row.

    Buyers with equal figures are one weighted row of the regression, whose size is
    bounded by the calendar and the numbers of orders, not by the buyers.
    """
    dated = orders.where("status = 'completed' and customer_id is not null and order_date is not null").select("customer_id", "order_date")
    cutoff = churn_cutoff(orders, days).select("cutoff_date").scalar()
    dated = dated.withColumn("cutoff", cutoff).withColumn("earlier", F.date_sub("cutoff", days))
    buyers = staged(dated.groupBy("customer_id").agg(
        _as_of(F.col("cutoff")).alias("now"), _as_of(F.col("earlier"), F.col("cutoff")).alias("before")), "churn-risk")
    seen = buyers.where("before.orders > 0").groupBy("before").agg(F.count(F.lit(1)).cast("double").alias("buyers"))
    learned = staged(seen.select(
        array_to_vector(F.array(*_features("before"))).alias("features"), F.col("before.churned").cast("double").alias("label"), "buyers"), "churn-risk")
    if learned.isEmpty():
        risk = F.lit(0.5)
    else:
        model = LogisticRegression(weightCol="buyers", regParam=1e-4).fit(learned)
        weighted = sum((F.lit(float(w)) * x for w, x in zip(model.coefficients, _features("now"))), F.lit(float(model.intercept)))
        risk = 1 / (1 + F.exp(-weighted))
    return buyers.where("now.orders > 0").select("customer_id", risk.alias("churn_risk"), F.col("now.churned").alias("churned"))
