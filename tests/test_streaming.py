"""Streaming jobs over small landing folders built here: batches in several
micro-batches, and a restart that resumes from the checkpoint."""

import datetime as dt
import os
import time
from decimal import Decimal as D
from bankmart.streaming import monitors
LOAN_SCHEMA = ("loan_id bigint, account_id string, date string, amount decimal(18,2), duration bigint, "
               "payments decimal(18,2), status string, loaded_at timestamp, line_no bigint")


def day(n):
    return dt.datetime(1996, 1, 1, 3) + dt.timedelta(days=n)


def land_file(spark, rows, schema, landing, name, order):
    path = os.path.join(landing, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    t = time.time() - 3600 + order
    for root, _, files in os.walk(path):
        for f in files:
            os.utime(os.path.join(root, f), (t, t))


def posting(tid, account, date, amount, loaded, line):
    return (tid, account, date, "PRIJEM", "VKLAD", D(amount), D(amount), "", "", "", loaded, line)


def test_loan_events_do_not_repeat_after_restart(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")

    def loan(status, n, line):
        return (1, "7", "960101", D("1.00"), 12, D("1.00"), status, day(n), line)

    land_file(spark, [loan("C", 0, 1), loan("C", 1, 1)], LOAN_SCHEMA, landing, "b0", 0)
    schema = spark.read.parquet(os.path.join(landing, "b0")).schema
    monitors.loan_status_change_events(spark, landing, work, schema, 1).collect()
    land_file(spark, [loan("D", 2, 1), loan("d", 3, 1), loan("d", 3, 0)], LOAN_SCHEMA, landing, "b1", 1)
    out = monitors.loan_status_change_events(spark, landing, work, schema, 1)
    events = sorted((r["loaded_at"], r["previous_status"], r["new_status"]) for r in out.collect())
    assert events == [(day(0), None, "C"), (day(2), "C", "D"), (day(3), "D", "d")]
