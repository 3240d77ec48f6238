"""The risk that an active digital user stops logging in within the next thirty days.

The model is a logistic regression on how a user logged in over ninety days. It learns from
earlier cut dates, whose outcomes were known at the cut. Users are first counted by their
measures, which gives a table of bounded size whatever the number of users; the regression
is fitted on that table, and its result applied as a plain column expression.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpulse.operators.logins import success_flag

ACTIVE_DAYS, AHEAD_DAYS = 90, 30
#: Earlier cut dates to learn from, each as many days before the one to predict for.
EARLIER_CUTS = (30, 60)
#: One user who lapsed and one who stayed keep the fit defined where everybody does the same.
PRIOR_USERS = [(ACTIVE_DAYS // 2, 1, 1, 1), (0, ACTIVE_DAYS // 2, 0, 1)]


def _features(silent: Column, active: Column) -> list[Column]:
    """Silence in days, days with a login, and silence against the user's usual gap."""
    return [F.log1p(silent), F.log(active), F.log1p(silent * active / ACTIVE_DAYS), silent / ACTIVE_DAYS]


def _measures(cut: Column) -> tuple[Column, Column, Column]:
    """Days of silence, days with a success and whether one follows, from one row per user and day."""
    day = F.col("day")
    within = (day > F.date_sub(cut, ACTIVE_DAYS)) & (day <= cut)
    silent = F.datediff(cut, F.max(F.when(within, day)))
    return silent, F.count_if(within), F.count_if((day > cut) & (day <= F.date_add(cut, AHEAD_DAYS)))


def lapse_risk(logins: DataFrame, anchor: Column, cut: Column | None = None) -> DataFrame:
    """``username, last_success, lapsed, lapse_risk`` of every user with a success in the 90 days up to ``cut``.

    ``cut`` is 30 days before the anchor by default. ``lapsed`` is what came of it, NULL while that
    isn't known. Events after the cut change no risk.
    """
    cut = F.date_sub(anchor, AHEAD_DAYS) if cut is None else cut
    successes = logins.where(success_flag() & F.col("username").isNotNull())
    days = successes.groupBy("username", F.to_date("login_time").alias("day")).agg(F.max("login_time").alias("latest"))
    model = _fitted(days, cut)
    silent, active, later = _measures(cut)
    users = days.groupBy("username").agg(
        F.max(F.when(F.col("day") <= cut, F.col("latest"))).alias("last_success"),
        silent.alias("silent"),
        active.alias("active"),
        later.alias("later"),
    )
    intercept, *weights = model
    odds = F.lit(intercept)
    for weight, feature in zip(weights, _features(F.col("silent"), F.col("active"))):
        odds = odds + F.lit(weight) * feature
    lapsed = F.when(F.date_add(cut, AHEAD_DAYS) <= anchor, (F.col("later") == 0).cast("int"))
    return users.where("active > 0").select(
        "username", "last_success", lapsed.alias("lapsed"), (1 / (1 + F.exp(-odds))).alias("lapse_risk")
    )


def _fitted(days: DataFrame, cut: Column) -> list[float]:
    """Intercept and weights, learned from users at earlier cuts."""
    cases = []
    for back in EARLIER_CUTS:
        silent, active, later = _measures(F.date_sub(cut, back))
        cases.append(F.struct(silent.alias("silent"), active.alias("active"), (later == 0).cast("int").alias("lapsed")))
    known = days.where(F.col("day") <= cut).groupBy("username").agg(F.array(*cases).alias("cases"))
    counted = known.select(F.explode("cases").alias("case")).select("case.*").where("active > 0")
    counted = counted.groupBy("silent", "active", "lapsed").agg(F.count("*").alias("users"))
    prior = days.sparkSession.createDataFrame(PRIOR_USERS, "silent int, active long, lapsed int, users long")
    # At most 90 x 90 x 2 rows; in order, so that equal counts give equal weights.
    table = counted.unionByName(prior).coalesce(1).sortWithinPartitions("silent", "active", "lapsed", "users")
    names = [f"feature_{k}" for k in range(4)]
    table = table.select("lapsed", F.col("users").cast("double"), *[f.alias(n) for n, f in zip(names, _features(F.col("silent"), F.col("active")))])
    fit = LogisticRegression(labelCol="lapsed", weightCol="users", regParam=1e-4).fit(VectorAssembler(inputCols=names, outputCol="features").transform(table))
    return [float(fit.intercept), *map(float, fit.coefficients)]
