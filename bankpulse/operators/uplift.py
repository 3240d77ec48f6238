"""What follow-up contacts change: dormant customers who return, against others nobody contacted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.operators.logins import success_flag


def customer_activity(logins: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each enrolled customer with ``enrolled_on`` and ``days``, the sorted dates of successful logins.

    A shared login comes down to one row a day before it meets its customers.
    """
    days = logins.where(success_flag()).select(F.col("username").alias("contract_number"), F.to_date("login_time").alias("day")).distinct()
    joined = contracts.join(days, "contract_number", "left")
    return joined.groupBy("customer_id").agg(
        F.min("enrolled_on").alias("enrolled_on"), F.array_sort(F.collect_set("day")).alias("days")
    )


def daily_returns(customers: DataFrame, dormant_days: int, return_days: int) -> DataFrame:
    """``day, n_dormant, n_returning`` of all customers, for each day on which either number changes.

    A customer is dormant from its enrolment, or ``dormant_days`` after a login, up to its next login.
    The starts and ends of these stretches are added up by day and then summed along the calendar,
    which costs a few rows for each login day and not one for each customer and day.
    """
    last = F.size("days")

    def changes(i: Column) -> Column:
        """Stretch i lies between login days i - 1 and i; missing ends leave it open."""
        login, following = F.get("days", i), F.get("days", i + 1)
        start = F.greatest("enrolled_on", F.date_add(F.get("days", i - 1), dormant_days + 1))
        back = F.greatest(start, F.date_sub(login, return_days))
        # On the very day of a login, only the login after it is a return.
        again = (start <= login) & (following <= F.date_add(login, return_days))

        def step(day: Column, dormant: int, returning: int, holds: Column) -> Column:
            return F.when(holds, F.struct(day.alias("day"), F.lit(dormant).alias("dormant"), F.lit(returning).alias("returning")))

        return F.array(
            step(start, 1, 0, login.isNull() | (start <= login)),
            step(F.date_add(login, 1), -1, 0, start <= login),
            step(back, 0, 1, back < login),
            step(login, 0, -1, back < login),
            step(login, 0, 1, again),
            step(F.date_add(login, 1), 0, -1, again),
        )

    steps = F.filter(F.flatten(F.transform(F.sequence(F.lit(0), last), changes)), lambda step: step.isNotNull())
    by_day = customers.where("enrolled_on IS NOT NULL").select(F.explode(steps).alias("step")).groupBy("step.day")
    summed = by_day.agg(F.sum("step.dormant").alias("dormant"), F.sum("step.returning").alias("returning"))
    # One row for each calendar day at most.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return summed.select("day", F.sum("dormant").over(so_far).alias("n_dormant"), F.sum("returning").over(so_far).alias("n_returning"))


def follow_up_uplift(
    follow_up_contacts: DataFrame,
    logins: DataFrame,
    contracts: DataFrame,
    anchor: Column,
    dormant_days: int = 90,
    return_days: int = 30,
) -> DataFrame:
    """Per contact method, the return rate of dormant customers and that of comparable customers.

    The control group of a contact are all customers dormant on the same day whom nobody ever contacted.
    ``contracts`` are enrolled contracts. Contacts too close to the ``anchor`` to judge are ``pending``.
    """
    customers = customer_activity(logins, contracts)
    contacts = follow_up_contacts.select("contact_method", "customer_id", F.to_date("contacted_on").alias("day")).distinct()
    control = customers.join(follow_up_contacts.select("customer_id").distinct(), "customer_id", "left_anti")
    daily = daily_returns(control, dormant_days, return_days)
    # The numbers of a day hold until they change again.
    rates = daily.select(
        F.col("day").alias("since"),
        F.lead("day", 1).over(Window.orderBy("day")).alias("until"),
        F.when(F.col("n_dormant") > 0, F.col("n_returning") / F.col("n_dormant")).alias("control"),
    )
    days = contacts.select("day").distinct()
    shares = days.join(F.broadcast(rates), (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until"))))

    def active(first: Column, last: Column) -> Column:
        return F.exists("days", lambda day: (day >= first) & (day <= last))

    judged = F.date_add("day", return_days) <= anchor
    dormant = (F.col("enrolled_on") <= F.col("day")) & ~active(F.date_sub("day", dormant_days), F.date_sub("day", 1))
    back = active(F.date_add("day", 1), F.date_add("day", return_days))
    counts = judged & F.coalesce(dormant, F.lit(False))
    found = contacts.join(customers, "customer_id", "left").join(shares.select("day", "control"), "day", "left")
    measured = found.groupBy("contact_method").agg(
        F.count_if(~judged).alias("pending"),
        F.count_if(counts).alias("contacted"),
        F.count_if(counts & back).alias("returned"),
        F.avg(F.when(counts, F.col("control"))).alias("control_rate"),
    )
    rate = F.when(F.col("contacted") > 0, F.col("returned") / F.col("contacted"))
    return measured.select(
        "contact_method", "pending", "contacted", "returned", rate.alias("return_rate"), "control_rate", (rate - F.col("control_rate")).alias("uplift")
    )
