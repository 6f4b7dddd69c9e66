"""Physical plans: filters and columns reach the scan, lookups broadcast,
exact distinct counts avoid the expand step, top-k skips the global sort."""

from kestrel.operators import retail as retail_ops
from kestrel.operators.upsert import upsert
from kestrel.plans import landing, retail, silver, wine_stats
from tests.conftest import data_dir


def plan(df) -> str:
    """The final physical plan after the query ran (adaptive plans also print
    their initial plan, which is cut off here)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_premium_filter_is_pushed_to_the_scan(spark):
    p = retail.premium_na_items(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,50.0), In(country, [CA,US])]" in p


def test_model_rows_read_only_needed_columns(spark):
    p = retail.complete_model_rows(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    read_schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "category" not in read_schema and "item_id" not in read_schema and "price" in read_schema


def test_department_lookup_is_broadcast(spark):
    assert "BroadcastHashJoin" in plan(retail.items_with_dept(spark, data_dir("sf0.001")))


def test_distinct_orders_without_expand(spark):
    p = plan(retail.country_category_report(spark, data_dir("sf0.001")))
    assert "Expand" not in p and "HashAggregate" in p


def test_latest_items_uses_take_ordered(spark):
    assert "TakeOrderedAndProject" in plan(retail.latest_items(spark, data_dir("sf0.001")))


def test_wine_profile_is_one_aggregation(spark):
    p = plan(wine_stats.wine_feature_profile(spark, data_dir("sf0.001")))
    assert p.count("HashAggregate") <= 2 and "SortMergeJoin" not in p


def test_sales_ingest_needs_no_shuffle(spark):
    p = plan(landing.ingest_sales_csv(spark, data_dir("sf0.001")))
    assert "Exchange" not in p and "EvalPython" not in p


def test_landing_report_shuffles_once_by_file(spark):
    p = plan(landing.landing_quality_report(spark, data_dir("sf0.001")))
    assert p.count("Exchange hashpartitioning") == 1 and "Join" not in p


def test_small_batch_upsert_never_shuffles_the_target(spark):
    base = data_dir("sf0.01")
    target = retail_ops.premium_enriched(spark.read.parquet(f"{base}/line_items.parquet"))
    source = silver.prepare_corrections(spark.read.parquet(f"{base}/item_corrections.parquet").where("batch_id = 1"))
    assert source.count() > 0
    p = plan(upsert(target, source.drop("batch_id"), key="item_id"))
    assert "SortMergeJoin" not in p and "ShuffledHashJoin" not in p


def test_revenue_change_is_one_aggregation_without_join(spark):
    base = data_dir("sf0.001")
    lines = spark.read.parquet(f"{base}/line_items.parquet")
    p = plan(silver.revenue_change(lines, lines))
    assert "Join" not in p and p.count("Exchange hashpartitioning") == 1
