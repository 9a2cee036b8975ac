"""Published tables are replaced whole; staging views are read by name from other sessions."""

import pytest

from bankmart.plans.models import STAGING_VIEWS, Models
from bankmart.plans.publish import publish_table
from bankmart.plans.views import create_staging_views

from .helpers import normalize


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_a_published_table_replaces_rows_partitions_and_columns(spark, tmp_path, partition_by):
    def publish(rows, columns, parts=partition_by):
        stored = publish_table(spark.createDataFrame(rows, columns), "replaced", "publish_tests", parts, str(tmp_path / "replaced"))
        read = spark.newSession().table("publish_tests.replaced")
        assert sorted(read.select(stored.columns).collect()) == sorted(stored.collect()) == sorted(rows)
        return read

    publish([(1, "x"), (2, "y")], "id int, part string")
    publish([(3, "x")], "id int, part string")
    assert publish([(4, "007", 0.5)], "id long, part string, added double").columns[0] == "id"
    publish([("z", 5)], "part string, id int", ["part"])
    assert publish([("z", 6)], "part string, id int", []).count() == 1


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_staging_views_equal_the_models(spark, request, folder):
    tables = request.getfixturevalue(folder)
    create_staging_views(spark, tables, "view_tests")
    reader, models = spark.newSession(), Models.at(spark, tables)
    for name in STAGING_VIEWS:
        view, model = reader.table(f"view_tests.{name}"), getattr(models, name)
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in model.schema]
        assert normalize(view.collect()) == normalize(model.collect()), name
