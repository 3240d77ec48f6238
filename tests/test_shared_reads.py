"""Reports that ask several questions of one large table read and shuffle it once, and get the same answers."""

import datetime as dt
from decimal import Decimal

import pytest

from bankpulse.functions.time import date_literal, ts_literal
from bankpulse.operators import campaigns, logins
from bankpulse.sources.tables import table_schema

TODAY = "2024-03-31"


def at(day, hour=12, month=3):
    return dt.datetime(2024, month, day, hour)


@pytest.fixture
def stored(spark, tmp_path):
    """A function that stores rows, given as dictionaries, as an input table; columns left out are NULL."""

    def store(table, rows):
        schema, path = table_schema(table), str(tmp_path / f"{table}.parquet")
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(path)
        return spark.read.parquet(path)

    return store


def reads(df, column):
    """How often the plan that has run reads the stored table with ``column``."""
    ran = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return sum("FileScan" in line and f"{column}#" in line for line in ran.splitlines())


def login(i, user, time, device="WEB", message="Success"):
    return dict(event_id=i, username=user, event_time=time, application=device, event_message=message, transaction_type="LoginTransaction")


def test_login_profile_finds_first_and_last_attempts_in_one_read(spark, stored):
    events = [
        login(1, "Ann ", at(1)),
        login(2, "ann", at(1), "USSD", None),
        login(3, "ann", at(20), message="Failed"),
        login(3, "ann", at(20), message="Failed"),
        login(4, "ann", None),
        login(5, None, at(2)),
        login(6, "bob", at(5)),
        login(7, "bob", dt.datetime(2023, 12, 9), message=None),
        login(8, "eve", None),
    ]
    today = date_literal(TODAY)
    rows = logins.login_events(stored("channel_activity", events))
    recent = logins.recent_logins(logins.login_history(rows, today))
    profile = logins.login_profile(rows, recent, ts_literal("2024-03-31 09:00:00"), today, ordered=False)
    columns = ["username", "login_attempts", "first_device", "first_login_status", "first_login_attempt", "last_device", "last_login_status", "last_login_attempt"]
    got = profile.select(columns)
    assert sorted((tuple(r) for r in got.collect()), key=str) == [
        ("ann", 3, "USSD", None, at(1), "WEB", "Failed", at(20)),
        ("ann", 3, "WEB", "Success", at(1), "WEB", "Failed", at(20)),
        ("bob", 1, "WEB", None, dt.datetime(2023, 12, 9), "WEB", "Success", at(5)),
    ]
    # One read counts the recent attempts, and one finds the first and the last attempts.
    assert reads(got, "event_time") == 2


@pytest.mark.parametrize("flag_days, login_days", [(30, 90), (90, 30)])
def test_follow_up_conversion_reads_logins_and_transactions_once(spark, stored, flag_days, login_days):
    contacts = [dict(customer_id=c, contacted_on=at(1), agent_code="a", contact_method="CALL") for c in (1, 2, 3, None)]
    events = [login(1, " U1", at(30)), login(2, "u1", at(2, month=2)), login(3, "u2", at(1, month=2)), login(4, None, at(30))]
    events += [login(5, "u3", at(1, month=4)), login(6, "u3", None)]
    txn = dict(account_number=7, type="BILL", amount=Decimal("5.00"), status="Failed")
    txns = [
        dict(txn, txn_id=1, customer_id=1, txn_time=at(29)),
        dict(txn, txn_id=2, customer_id=1, txn_time=at(30)),
        dict(txn, txn_id=3, customer_id=2, txn_time=at(1, month=1), type=None),
        dict(txn, txn_id=4, customer_id=None, txn_time=at(30)),
    ]
    pairs = spark.createDataFrame([("u1", 1), ("u2", 2), ("u3", 3), (None, 3)], "contract_number string, customer_id long")
    fees = spark.createDataFrame([], "posting_id long, account_number long, transaction_date timestamp_ntz, charge_amount decimal(18,2), narrative string")
    report = campaigns.follow_up_conversion(
        stored("follow_up_contacts", contacts), stored("channel_activity", events), pairs, stored("digital_txns", txns), fees, date_literal(TODAY), flag_days, login_days
    )
    got = report.select("customer_id", "new_status", "max_log_in_date", "did_transact", "max_tran_date")
    second = (campaigns.TRANSFORMED, None) if flag_days > login_days else (campaigns.NOT_TRANSFORMED, dt.date(2024, 2, 1))
    traded = campaigns.TRANSACTED if flag_days > 89 else campaigns.NOT_TRANSACTED
    assert sorted((tuple(r) for r in got.collect()), key=str) == [
        (1, campaigns.TRANSFORMED, dt.date(2024, 3, 30), campaigns.TRANSACTED, dt.date(2024, 3, 30)),
        (2, *second, traded, dt.date(2024, 1, 1) if flag_days > 89 else None),
        (3, campaigns.NOT_TRANSFORMED, None, campaigns.NOT_TRANSACTED, None),
        (None, campaigns.NOT_TRANSFORMED, None, campaigns.NOT_TRANSACTED, None),
    ]
    assert reads(got, "event_time") == 1
    assert reads(got, "txn_time") == 1


def test_resolved_logins_drop_repeats_where_they_meet_their_customers(spark, stored):
    events = [login(1, "U1 ", at(1)), login(1, "U1 ", at(1)), login(1, "u1", at(2)), login(2, "u9", at(1)), login(3, None, at(1), None)]
    events += [login(3, None, at(1), None), login(None, "u1", None), dict(login(4, "u1", at(1)), transaction_type=None)]
    enrolled = [("u1", 1), ("u1", 1), ("u1", 2), ("u1", None), (None, 3)]
    pairs = stored("enrol_onboard", [dict(contract_number=n, customer_id=c) for n, c in enrolled]).select("contract_number", "customer_id")
    got = campaigns.resolved_login_customers(stored("channel_activity", events), pairs)
    planned = got._jdf.queryExecution().executedPlan().toString()
    assert sorted((tuple(r)[:3] for r in got.collect()), key=str) == sorted(
        [(i, "u1", c) for i in (1, 1, None) for c in (1, 2, None)] + [(2, "u9", None), (3, None, None)], key=str
    )
    # The logins once, the customers once to drop repeats and once to meet the logins.
    assert planned.count("Exchange hashpartitioning") == 3
    assert "Broadcast" not in planned
