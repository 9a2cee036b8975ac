"""Logs in buckets: new batches are merged in, and current rows need no shuffle of the log."""

from pyspark.sql import functions as F

from bankmart.plans import reports
from bankmart.plans.models import Models
from bankmart.plans.staging import latest_transactions
from bankmart.sources.bucketed import BucketedTables, keep_in_buckets

from .helpers import normalize


def test_new_batches_are_merged_into_buckets(spark, odd, tmp_path):
    log = Models.at(spark, odd).raw.bank_transactions
    spark.sql("CREATE DATABASE IF NOT EXISTS bucket_tests")

    def keep(rows):
        return keep_in_buckets(rows, "bucket_tests.log", "trans_id", str(tmp_path / "log"), 4)

    late = F.month("loaded_at") == 3
    assert keep(log.where(~late)).count() == log.where(~late).count()
    for _ in range(2):  # the second run finds nothing new
        kept = keep(log)
        assert kept.count() == log.count()
        assert normalize(latest_transactions(kept).collect()) == normalize(latest_transactions(log).collect())


def test_reports_read_buckets_without_a_shuffle(spark, sf0001, capsys):
    models, plain = Models(BucketedTables(spark, sf0001, buckets=4)), Models.at(spark, sf0001)
    models.latest_transactions.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Bucketed: true" in plan
    got = reports.month_end_balances(models.stg_transactions)
    assert normalize(got.collect()) == normalize(reports.month_end_balances(plain.stg_transactions).collect())
