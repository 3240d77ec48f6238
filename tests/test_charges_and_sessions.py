"""Sessions, charge matching, status periods and the contact list on small tables with answers written by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankpulse import queries as Q
from bankpulse.functions.time import date_literal
from bankpulse.operators.accounts import account_status_history
from bankpulse.operators.campaigns import next_contact_list
from bankpulse.operators.reconciliation import charge_reconciliation
from bankpulse.operators.sessions import digital_sessions
from bankpulse.plans.engagement import PERSONA_BOTH
from bankpulse.sources.tables import Tables, table_schema


def at(hour, minute=0, second=0, day=1):
    return dt.datetime(2024, 3, day, hour, minute, second)


def rows_of(spark, table, rows):
    """Rows of an input table from dictionaries; columns left out are NULL."""
    schema = table_schema(table)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_a_pause_of_exactly_half_an_hour_keeps_a_visit_together(spark):
    def event(i, user, time, kind="LoginTransaction", message="Success", application="WEB"):
        return dict(event_id=i, username=user, event_time=time, transaction_type=kind, event_message=message, application=application)

    events = [
        event(1, " Ann\t", at(9, 50)),
        event(1, " Ann\t", at(9, 50)),
        event(2, "ann", at(10, 20), "BalanceEnquiry"),
        event(3, "ann", at(11, 20, 1), message="FAILED"),
        event(4, "ann", at(10, 40), application="FRONTOFFICE"),
        event(5, None, at(10, 0)),
        event(6, "bob", at(23, 50), message=None),
    ]
    txns = [
        dict(txn_id=1, contract_number="ANN", txn_time=at(10, 50), status="Executed", amount=Decimal("2.50")),
        dict(txn_id=2, contract_number="bob", txn_time=at(0, 10, day=2), status="Failed", amount=Decimal("9.00")),
    ]
    got = digital_sessions(rows_of(spark, "channel_activity", events), rows_of(spark, "digital_txns", txns))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("ann", at(9, 50), at(10, 50), 1, 1, 1, 1, 1, Decimal("2.50")),
        ("ann", at(11, 20, 1), at(11, 20, 1), 1, 0, 0, 0, 0, Decimal("0.00")),
        ("bob", at(23, 50), at(0, 10, day=2), 1, 0, 0, 1, 0, Decimal("0.00")),
    ]


def test_repeated_and_incomplete_actions_are_shuffled_once_before_they_are_added_up(spark):
    def event(i, user, time, kind="LoginTransaction"):
        return dict(event_id=i, username=user, event_time=time, transaction_type=kind, event_message="Success", application="APP")

    events = [event(1, "ann", at(9)), event(1, "ann", at(9)), event(1, "ANN", at(9)), event(1, "ann", at(9), None)]
    events += [event(2, "ann", None), event(None, "ann", at(9, 29)), event(3, None, at(9)), event(4, " ", at(9))]
    txn = dict(txn_id=1, contract_number="ann", txn_time=at(9, 59), status="Executed", amount=None)
    txns = [txn, txn, dict(txn, status=None), dict(txn, txn_time=None), dict(txn, contract_number=None)]
    got = digital_sessions(rows_of(spark, "channel_activity", events), rows_of(spark, "digital_txns", txns))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("", at(9), at(9), 1, 1, 0, 0, 0, Decimal("0.00")),
        ("ann", at(9), at(9, 59), 3, 3, 1, 2, 1, Decimal("0.00")),
    ]
    ran = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Events, transactions, and the sums of each user's slots.
    assert ran.count("Exchange hashpartitioning") == 3


def test_spellings_of_one_user_join_one_visit(spark):
    rows = [(" ann", at(9)), ("ANN", at(9, 5)), (" ann", at(9, 29)), ("ann", at(9, 59)), ("ann", at(10, 30))]
    events = [
        dict(event_id=i, username=name, event_time=time, transaction_type="Enquiry", application="WEB") for i, (name, time) in enumerate(rows)
    ]
    got = digital_sessions(rows_of(spark, "channel_activity", events), rows_of(spark, "digital_txns", []))
    assert sorted(tuple(r)[:6] for r in got.collect()) == [
        ("ann", at(9), at(9, 59), 0, 0, 4),
        ("ann", at(10, 30), at(10, 30), 0, 0, 1),
    ]


def test_charges_go_to_the_latest_transaction_within_a_day(spark):
    def txn(i, time, account=7, status="Executed"):
        return dict(txn_id=i, account_number=account, txn_time=time, status=status, type="BILL")

    txns = [txn(1, at(8)), txn(3, at(9)), txn(2, at(9)), txn(4, at(9, 30), status="Failed"), txn(5, at(9), account=8)]
    txns.append(txns[0])
    fee = "posting_id long, account_number long, transaction_date timestamp_ntz, charge_amount decimal(18,2), narrative string"
    one = Decimal("1.00")
    fees = spark.createDataFrame(
        [
            (10, 7, at(9, 45), one, "charges"),
            (11, 7, at(9, day=2), one, "charges"),
            (12, 7, at(9, 0, 1, day=2), one, "charges"),
            (13, 7, at(7), one, "charges"),
            (14, 9, at(9), one, "charges"),
        ],
        fee,
    )
    got = charge_reconciliation(fees, rows_of(spark, "digital_txns", txns))
    keys = [(r.txn_id, r.posting_id, r.account_number, r.outcome) for r in got.collect()]
    assert sorted(keys, key=str) == sorted(
        [
            (2, 10, 7, "charged"),
            (2, 11, 7, "charged"),
            (None, 12, 7, "no transaction"),
            (None, 13, 7, "no transaction"),
            (None, 14, 9, "no transaction"),
            (1, None, 7, "not charged"),
            (3, None, 7, "not charged"),
            (5, None, 8, "not charged"),
        ],
        key=str,
    )


def test_a_returning_status_begins_a_new_period_and_gaps_end_none(spark):
    def day(d, account, status):
        return dict(reporting_date=dt.date(2024, 3, d), account_number=account, customer_id=1, branch_id=None, account_status=status, closure_flag="N")

    snapshots = [day(1, 1, "A"), day(1, 1, "A"), day(3, 1, "A"), day(4, 1, None), day(5, 1, None), day(6, 1, "A"), day(2, 2, "D"), day(7, 3, "A")]
    got = account_status_history(rows_of(spark, "account_snapshots", snapshots))
    periods = [(r.account_number, r.account_status, r.valid_from.day, r.valid_to and r.valid_to.day, r.missing_days) for r in got.collect()]
    assert sorted(periods, key=str) == [
        (1, "A", 1, 3, 1),
        (1, "A", 6, None, 1),
        (1, None, 4, 5, 0),
        (2, "D", 2, None, 5),
        (3, "A", 7, None, 0),
    ]


def test_contact_list_leaves_out_the_engaged_the_recent_and_the_unreachable(spark):
    schema = "customer_id long, name string, branch string, region string, persona string, last_login_attempt timestamp_ntz"
    report = spark.createDataFrame(
        [(i, f"n{i}", "b", "r", PERSONA_BOTH if i == 1 else "Never logged in", None) for i in range(1, 7)], schema
    )
    # Phone numbers made up for the test.
    phones = {1: "+1", 2: "+(2) 2", 3: "3", 4: " +() ", 5: None, 6: "6"}
    customers = rows_of(spark, "bank_customers", [dict(customer_id=i, phone=p) for i, p in phones.items()])
    contacts = [(3, at(9, day=2)), (3, at(9, day=1)), (6, at(23, day=1)), (6, at(1, day=1))]
    follow_ups = rows_of(spark, "follow_up_contacts", [dict(customer_id=i, contacted_on=t) for i, t in contacts])
    got = next_contact_list(report, customers, follow_ups, date_literal("2024-04-01"), PERSONA_BOTH)
    assert sorted((r.customer_id, r.contact, r.last_contacted) for r in got.collect()) == [
        (2, "2 2", None),
        (6, "6", dt.date(2024, 3, 1)),
    ]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_totals_agree_with_the_tables(spark, folder, request):
    root = request.getfixturevalue(folder)
    t = Tables(spark, root)
    txns = t.digital_txns.select("txn_id").distinct().count()
    assert Q.digital_sessions(spark, root).agg(F.sum("txns")).first()[0] == txns
    charges = Q.charge_reconciliation(spark, root).filter("posting_id IS NOT NULL")
    total = [F.count("*"), F.sum("charge_amount")]
    assert charges.agg(*total).first() == Q.fee_postings(spark, root).agg(*total).first()
    listed = Q.next_contact_list(spark, root)
    assert listed.count() == listed.select("customer_id").distinct().count()
