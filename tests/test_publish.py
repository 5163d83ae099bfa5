"""Published models: two destinations, bars that land after publishing, a later session, and empty inputs."""

from __future__ import annotations


import pytest

from marketlens.plans import publish
from marketlens.session import fresh_workspace
from tests.oracle import duck

NEEDED = ["price_bars", "loads", "company_profiles", "run_audit"]


@pytest.fixture
def landing(spark, sf0001, tmp_path):
    """Raw tables as folders, with the bars of a few symbols."""
    for name in NEEDED:
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "price_bars":
            rows = rows.where("symbol < 'C'")
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def rows(df):
    return sorted(str(r) for r in df.drop("loaded_at", "built_at").collect())


def test_views_follow_their_inputs_and_tables_wait_for_the_next_publication(spark, sf0001, landing):
    first, second = (publish.Destination(spark, landing, fresh_workspace(spark, name)) for name in ("prod", "dev"))
    for destination in (first, second):
        destination.publish()
    view, table = "int_price_metrics", "fct_daily_performance"
    views, tables = rows(first.read(view)), rows(first.read(table))
    assert views == rows(publish.VIEWS[view](spark, landing)) and tables == rows(publish.TABLES[table](spark, landing))

    spark.read.parquet(f"{sf0001}/price_bars.parquet").where("symbol >= 'C'").write.mode("append").parquet(f"{landing}/price_bars.parquet")
    assert len(rows(first.read(view))) > len(views)
    assert spark.table(first.view_name(view)).count() == first.read(view).count()
    assert rows(first.read(table)) == tables
    second.publish()
    assert len(rows(second.read(table))) > len(tables)
    assert rows(first.read(table)) == tables  # the other destination stays as it was

    later = publish.Destination(spark.newSession(), landing, first.root)
    assert rows(later.read(table)) == tables
    with pytest.raises(ValueError, match="nothing was published"):
        publish.Destination(spark, landing, fresh_workspace(spark, "none")).read(table)


def test_models_without_rows_keep_their_columns(spark, landing, tmp_path):
    empty = str(tmp_path / "empty")
    for name in NEEDED:
        spark.read.parquet(f"{landing}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    root = fresh_workspace(spark, "empty")
    counts = publish.publish_models(spark, empty, root)
    assert [r.row_count for r in counts.collect()] == [0] * 9
    fact = publish.Destination(spark, empty, root).read("fct_daily_performance")
    assert fact.columns == publish.TABLES["fct_daily_performance"](spark, empty).columns


def test_counts_equal_the_inputs(spark, sf0001):
    found = {r.model_name: (r.dataset, r.kind, r.row_count) for r in publish.publish_models(spark, sf0001).collect()}
    _, ((audit, companies),) = duck("SELECT (SELECT count(*) FROM run_audit), (SELECT count(*) FROM company_profiles)", sf0001)
    assert found["stg_runs"] == ("staging", "view", audit)
    assert found["dim_company"] == ("marts", "table", companies)
    assert found["stg_prices"][2] == found["int_trend_metrics"][2] > 0
