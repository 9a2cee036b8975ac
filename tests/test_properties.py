"""Invariants that hold for any input: idempotence, history shape, totals, partitioning."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from bankmart import jobs
from bankmart.operators.latest import latest_by_key
from bankmart.plans import marts, staging
from bankmart.plans.models import Models
from bankmart.sources.tables import RawTables


def as_set(df):
    return sorted(map(tuple, df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_current_rows_are_idempotent(spark, odd):
    once = latest_by_key(RawTables(spark, odd).bank_transactions, "trans_id")
    twice = latest_by_key(once, "trans_id")
    assert once.count() == twice.count() == once.select("trans_id").distinct().count()
    assert as_set(once) == as_set(twice)


def check_history_shape(history, key):
    w = Window.partitionBy(key).orderBy("valid_from")
    shaped = history.select(
        key, "valid_from", "valid_to",
        F.lead("valid_from").over(w).alias("next_from"),
    )
    assert shaped.where(
        ~F.col("valid_to").eqNullSafe(F.col("next_from"))
    ).count() == 0  # each version ends where the next begins; only the last is open
    opens = history.where(F.col("valid_to").isNull()).groupBy(key).count()
    assert opens.where(F.col("count") != 1).count() == 0
    assert opens.count() == history.select(key).distinct().count()


def test_history_versions_are_contiguous_with_one_open(spark, odd):
    check_history_shape(jobs.dim_client_district_historical(spark, odd), "client_id")
    check_history_shape(jobs.fact_loan_event(spark, odd), "loan_id")


def test_daily_counts_add_up_to_the_posting_fact(spark, odd):
    m = Models.at(spark, odd)
    total = m.fact_daily_account_closing_balance.agg(F.sum("number_of_transactions")).collect()[0][0]
    assert total == m.fact_transaction.count()
    # The two ways of building the daily fact agree.
    assert as_set(m.fact_daily_account_closing_balance) == as_set(
        marts.fact_daily_account_closing_balance(m.fact_transaction)
    )


def test_results_do_not_depend_on_partitioning(spark, odd):
    raw = RawTables(spark, odd)
    base = as_set(Models.at(spark, odd).fact_daily_account_closing_balance)
    postings = raw.bank_transactions
    for n in (1, 13):
        stg = Models(raw)
        stg.__dict__["stg_transactions"] = staging.stg_transactions(postings.repartition(n))
        assert as_set(stg.fact_daily_account_closing_balance) == base


T = dt.datetime(1996, 1, 1, 3)


def test_two_owners_fan_out(spark):
    postings = spark.createDataFrame(
        [(1, "A", dt.date(1996, 1, 1), "credit", "x", D("5.00"), D("5.00"), "", "", ""),
         (2, "A", dt.date(1996, 1, 1), "withdrawal", "x", D("2.00"), D("3.00"), "", "", ""),
         (3, "B", dt.date(1996, 1, 1), "credit", "x", D("7.00"), D("7.00"), "", "", "")],
        "transaction_id long, account_id string, transaction_date date, transaction_type string, "
        "transaction_operation string, transaction_amount decimal(18,2), "
        "account_balance_after_transaction decimal(18,2), transaction_characterisation string, "
        "bank_code string, partner_account_id string",
    )
    links = spark.createDataFrame(
        [(1, 1, "A", "OWNER"), (2, 2, "A", "OWNER"),   # account A: two owners, same district
         (3, 3, "B", "OWNER"), (4, 4, "B", "OWNER")],  # account B: two owners, different districts
        "disposition_id long, client_id long, account_id string, type string",
    )
    clients = spark.createDataFrame(
        [(1, None, "M", 1, "n"), (2, None, "M", 1, "n"), (3, None, "M", 1, "n"), (4, None, "M", 2, "s")],
        "client_id long, date_of_birth date, sex string, district_id long, district_name string",
    )
    fact = marts.fact_transaction(postings, links, clients)
    assert fact.count() == 6
    daily = {(r["account_id"], r["district_id"]): (r["number_of_transactions"], r["closing_balance"],
                                                   r["absolute_transaction_value"], r["net_transaction_value"])
             for r in marts.daily_closing_balance_from_postings(postings, links, clients).collect()}
    assert daily == {
        ("A", 1): (4, D("3.00"), D("14.00"), D("6.00")),   # counted once per owner
        ("B", 1): (1, D("7.00"), D("7.00"), D("7.00")),
        ("B", 2): (1, D("7.00"), D("7.00"), D("7.00")),
    }
    assert daily == {
        (r["account_id"], r["district_id"]): (r["number_of_transactions"], r["closing_balance"],
                                              r["absolute_transaction_value"], r["net_transaction_value"])
        for r in marts.fact_daily_account_closing_balance(fact).collect()
    }


def test_standing_order_executions_match_partner_and_amount(spark):
    orders = spark.createDataFrame(
        [(1, "7", "AB", "00456", D("250.00"), "SIPO"), (2, "7", "CD", "00999", D("10.00"), "UVER"),
         (3, "8", "AB", "00456", None, "")],
        "order_id long, account_id string, bank_to string, account_to string, amount decimal(18,2), k_symbol string",
    )
    postings = spark.createDataFrame(
        [(1, "7", dt.date(1996, 1, 5), "withdrawal", D("250.00"), "AB", "00456"),
         (2, "7", dt.date(1996, 1, 20), "withdrawal", D("250.00"), "AB", "00456"),
         (3, "7", dt.date(1996, 2, 5), "withdrawal", D("250.00"), "AB", "00456"),
         (4, "7", dt.date(1996, 3, 5), "withdrawal", D("251.00"), "AB", "00456"),   # other amount
         (5, "7", dt.date(1996, 3, 5), "credit", D("250.00"), "AB", "00456"),       # not a withdrawal
         (6, "9", dt.date(1996, 3, 5), "withdrawal", D("250.00"), "AB", "00456")],  # other account
        "transaction_id long, account_id string, transaction_date date, transaction_type string, "
        "transaction_amount decimal(18,2), bank_code string, partner_account_id string",
    )
    from bankmart.plans import reports

    got = {r["order_id"]: (r["executions"], r["months_executed"], r["first_execution"], r["last_execution"])
           for r in reports.standing_order_executions(orders, postings).collect()}
    assert got == {
        1: (3, 2, dt.date(1996, 1, 5), dt.date(1996, 2, 5)),
        2: (0, 0, None, None),
        3: (0, 0, None, None),
    }


def test_loan_repayment_schedule_on_built_rows(spark):
    from bankmart.plans import reports

    loans = spark.createDataFrame(
        [(1, dt.date(1996, 1, 15), "7", D("300.00"), 3, D("100.00"), "running contract, OK so far"),
         (2, None, "8", D("100.00"), 12, D("10.00"), None)],  # no grant date: no schedule
        "loan_id long, date_granted date, account_id string, amount_granted decimal(18,2), "
        "loan_duration_months long, monthly_payments_amount decimal(18,2), loan_status_update string",
    )
    postings = spark.createDataFrame(
        [(1, "7", dt.date(1996, 2, 10), "withdrawal", D("100.00"), "loan payment"),
         (2, "7", dt.date(1996, 4, 10), "withdrawal", D("150.00"), "loan payment"),   # catches up
         (3, "7", dt.date(1996, 4, 11), "withdrawal", D("99.00"), "household"),      # not a loan payment
         (4, "7", dt.date(1996, 5, 10), "withdrawal", D("50.00"), "loan payment")],  # after the schedule
        "transaction_id long, account_id string, transaction_date date, transaction_type string, "
        "transaction_amount decimal(18,2), transaction_characterisation string",
    )
    got = sorted((r["loan_id"], r["month"], r["due"], r["paid"], r["arrears"])
                 for r in reports.loan_repayment_schedule(loans, postings).collect())
    assert got == [
        (1, dt.date(1996, 2, 1), D("100.00"), D("100.00"), D("0.00")),
        (1, dt.date(1996, 3, 1), D("100.00"), D("0.00"), D("100.00")),
        (1, dt.date(1996, 4, 1), D("100.00"), D("150.00"), D("50.00")),
    ]
