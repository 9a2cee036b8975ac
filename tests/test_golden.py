"""A small hand-written bank, loaded in two batches, through the staging views, marts
and both history tables. The rows are made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest

from bankmart import jobs

T1 = dt.datetime(2024, 2, 1)
T2 = dt.datetime(2024, 2, 2)

DISTRICTS = [
    (1, "Northtown", "north", "120000", "10", "20", "5", "1", "6", "62.5", "9500", "2.5", "3.25", "125", "4000", "4100"),
    (2, "Southvale", "south", "45000", "4", "13", "5", "1", "3", "48.5", "8200", "?", "7.0", "110", "?", "1350"),
]
CLIENTS_1 = [(1, "706213", 1), (2, "450204", 2), (3, "055101", 9), (4, "705001", 1)]
CLIENTS_2 = [(1, "706213", 2), (5, "800101", 1)]
ACCOUNTS = [("10", 2, "POPLATEK MESICNE", "930101"), ("20", 2, "POPLATEK TYDNE", "960229"),
            ("30", 1, "POPLATEK PO OBRATU", "971229"), ("40", 1, "OTHER", "950615")]
LINKS = [(1, 1, "10", "OWNER"), (2, 2, "10", "DISPONENT"), (3, 2, "20", "OWNER"), (4, 3, "30", "OWNER")]
CARDS = [(1, 1, "gold", "931107 00:00:00")]
LOANS_1 = [(1, "10", "940105", D("12000"), 12, D("1000.00"), "C"), (2, "20", "960429", D("24000"), 24, D("1000.00"), "A"),
           (3, "40", "970101", D("3600"), 36, D("100.00"), "X")]
LOANS_2 = [(1, "10", "940105", D("12000"), 12, D("1000.00"), "D"), (2, "20", "960429", D("25000"), 24, D("1000.00"), "A"),
           (3, "40", "970101", D("3600"), 36, D("100.00"), "A")]
ORDERS = [(1, "10", "YZ", "00456", D("250.00"), "SIPO")]
POSTINGS = [
    (1, "10", "950324", "PRIJEM", "VKLAD", D("1000.00"), D("1000.00"), "", None, None),
    (10, "10", "950324", "VYBER", "VYBER", D("50.00"), D("749.90"), " ", None, None),
    (9, "10", "950324", "VYDAJ", "VYBER", D("200.10"), D("799.90"), "SIPO", None, None),
    (11, "10", "950325", "PRIJEM", "PREVOD Z UCTU", D("300.00"), D("1049.90"), "DUCHOD", "AB", "00123"),
    (12, "20", "960301", "PRIJEM", "", D("209637.01"), D("209637.01"), "UROK", None, None),
    (13, "40", "960301", "VYDAJ", "VYBER KARTOU", D("25.00"), D("-25.00"), "", None, None),
]
SCHEMAS = {
    "bank_clients": "client_id long, birth_number string, district_id long",
    "bank_accounts": "account_id string, district_id long, frequency string, date string",
    "dispositions": "disp_id long, client_id long, account_id string, type string",
    "cards": "card_id long, disp_id long, type string, issued string",
    "loans": "loan_id long, account_id string, date string, amount decimal(18,2), duration long, "
             "payments decimal(18,2), status string",
    "standing_orders": "order_id long, account_id string, bank_to string, account_to string, "
                       "amount decimal(18,2), k_symbol string",
    "bank_transactions": "trans_id long, account_id string, date string, type string, operation string, "
                         "amount decimal(18,2), balance decimal(18,2), k_symbol string, bank string, account string",
}


def batches(first, second=None):
    rows = [(*r, T1, i + 1) for i, r in enumerate(first)]
    if second is not None:
        rows += [(*r, T2, i + 1) for i, r in enumerate(second)]
    return rows


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("bank")
    logs = {
        "bank_clients": batches(CLIENTS_1, CLIENTS_2),
        "bank_accounts": batches(ACCOUNTS, ACCOUNTS),
        "dispositions": batches(LINKS, LINKS),
        "cards": batches(CARDS, CARDS),
        "loans": batches(LOANS_1, LOANS_2),
        "standing_orders": batches(ORDERS, ORDERS),
        "bank_transactions": batches(POSTINGS, POSTINGS),
    }
    for name, rows in logs.items():
        schema = SCHEMAS[name] + ", loaded_at timestamp, line_no long"
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    districts = "a1 long, " + ", ".join(f"a{i} string" for i in range(2, 17))
    spark.createDataFrame(DISTRICTS, districts).write.parquet(str(root / "bank_districts.parquet"))
    return str(root)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_dim_client(spark, bank):
    got = rows(jobs.dim_client(spark, bank), "client_id", "date_of_birth", "sex", "district_id", "district_name")
    assert got == [
        (1, dt.date(1970, 12, 13), "F", 2, "Southvale"),   # moved in the second batch
        (2, dt.date(1945, 2, 4), "M", 2, "Southvale"),     # born before 1970
        (3, dt.date(1905, 1, 1), "F", 9, None),            # leading zero; unknown district kept
        (4, None, "M", 1, "Northtown"),                    # month 50: male, no date
        (5, dt.date(1980, 1, 1), "M", 1, "Northtown"),
    ]


def test_current_rows_do_not_grow_when_batches_repeat(spark, bank):
    assert jobs.stg_accounts(spark, bank).count() == 4
    assert jobs.latest_transactions(spark, bank).count() == 6
    assert jobs.permanent_orders(spark, bank).count() == 1


def test_daily_closing_balance(spark, bank):
    got = rows(jobs.fact_daily_account_closing_balance(spark, bank), "account_id", "accounting_date",
               "district_id", "number_of_transactions", "closing_balance",
               "absolute_transaction_value", "net_transaction_value")
    assert got == [
        # id 10 beats 9; the unknown type adds to the net flow; the owner's district, not the account's
        ("10", dt.date(1995, 3, 24), 2, 3, D("749.90"), D("1250.10"), D("849.90")),
        ("10", dt.date(1995, 3, 25), 2, 1, D("1049.90"), D("300.00"), D("300.00")),
        ("20", dt.date(1996, 3, 1), 2, 1, D("209637.01"), D("209637.01"), D("209637.01")),  # cents kept
        ("40", dt.date(1996, 3, 1), None, 1, D("-25.00"), D("25.00"), D("-25.00")),          # no owner
    ]


def test_district_marts(spark, bank):
    stats = rows(jobs.fact_district_statistic(spark, bank), "district_id", "year", "unemployment_rate",
                 "number_of_committed_crimes")
    assert stats == [(1, 1995, 2.5, 4000), (1, 1996, 3.25, 4100), (2, 1995, None, None), (2, 1996, 7.0, 1350)]
    dims = rows(jobs.dim_demographic_district(spark, bank), "district_id", "total_number_of_municipalities",
                "ratio_of_enterpreneurs")
    assert dims == [(1, 36, 0.125), (2, 23, 0.11)]
    accounts = {r["account_id"]: r["statement_issue_frequency"] for r in jobs.dim_account(spark, bank).collect()}
    assert accounts["40"] == "unknown"
    card = jobs.dim_credit_card(spark, bank).collect()[0]
    assert (card["date_of_issue"], card["date_of_expiry"]) == (dt.date(1993, 11, 7), dt.date(9999, 12, 31))


def test_client_history(spark, bank):
    got = rows(jobs.dim_client_district_historical(spark, bank), "client_id", "district_id", "district_name",
               "valid_from", "valid_to")
    assert got == [
        (1, 1, "Northtown", T1, T2), (1, 2, "Southvale", T2, None), (2, 2, "Southvale", T1, None),
        (3, 9, None, T1, None), (4, 1, "Northtown", T1, None), (5, 1, "Northtown", T2, None),
    ]


def test_loan_history(spark, bank):
    got = rows(jobs.fact_loan_event(spark, bank), "loan_id", "loan_status_update", "amount_granted",
               "district_id", "valid_from", "valid_to")
    assert got == [
        (1, "running contract, OK so far", D("12000.00"), 1, T1, T2),       # closed on change
        (1, "running contract, client in debt", D("12000.00"), 2, T2, None),  # takes the new district
        (2, "contract finished, no problems", D("24000.00"), 2, T1, None),    # unchecked change ignored
        (3, "contract finished, no problems", D("3600.00"), None, T2, None),  # null to a value is a change
        (3, None, D("3600.00"), None, T1, T2),
    ]
