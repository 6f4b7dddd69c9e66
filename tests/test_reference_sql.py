"""Every query with reference SQL returns the same rows as DuckDB on the same tables.

Jobs that merge correction batches must fail instead when a batch holds two
different rows for one item (the odd tables have such a batch).
"""

import pytest

from kestrel.operators.upsert import ConflictingSourceRows
from kestrel.plans import reference_sql, reference_sql_names
from kestrel.plans.registry import find_query
from tests.compare import duck, duck_rows, same_bag, spark_rows
from tests.conftest import data_dir

MERGING = {"correction_merge_job", "read_current_version", "read_version_as_of", "revenue_change_after_corrections", "silver_version_changes"}

CLASHES = """
SELECT count(*) FROM (
  SELECT batch_id, item_id FROM (
    SELECT DISTINCT * EXCLUDE (received_at) FROM item_corrections
    WHERE price > 50 AND country IN ('CA', 'US') {batch}
  ) WHERE item_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
"""


def must_fail(con, name: str) -> bool:
    if name in MERGING:
        return con.execute(CLASHES.format(batch="")).fetchall()[0][0] > 0
    if name == "upsert_items":
        return con.execute(CLASHES.format(batch="AND batch_id = 1")).fetchall()[0][0] > 0
    return False


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, folder):
    base = data_dir(folder)
    con = duck(base)
    if must_fail(con, name):
        with pytest.raises(ConflictingSourceRows):
            find_query(name)(spark, base).collect()
        return
    got = spark_rows(find_query(name)(spark, base))
    want = duck_rows(con, reference_sql(name))
    ok, why = same_bag(got, want)
    assert ok, why
