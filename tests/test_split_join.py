"""The join that splits off hot keys returns every row, whatever keys tie."""

from __future__ import annotations

from lexiflow.operators.quality import parse_records
from lexiflow.operators.skew import join_split_hot


def test_equally_frequent_keys_lose_no_row(spark):
    big = spark.range(6000).selectExpr("id", "if(id % 3 = 0, null, id % 2000) as k", "'x' as j").repartition(7)
    lookup = spark.range(0, 2000).selectExpr("id as k", "'x' as j", "id * 2 as found")
    joined = join_split_hot(big, lookup, ["k", "j"], max_hot=10).toPandas()
    assert sorted(joined.id) == list(range(6000))
    assert (joined.found[joined.k.notna()] == 2 * joined.k[joined.k.notna()]).all()
    assert joined.found[joined.k.isna()].isna().all()


def test_text_behind_a_json_value_is_a_fault(spark):
    # Made-up record bodies, most of them broken on purpose.
    bodies = {'{"a": 1}': True, ' {"a": 1}\n': True, '{"a": 1} x': False, '{"a": 1}] x': False, '{"a": 1}, 2': False, '{"a"': False, "": False, "null": True, "[1, 2]": True}
    rows = parse_records(spark.createDataFrame([(b,) for b in bodies], "body string")).selectExpr("body", "kind is not null as valid").collect()
    assert {r.body: r.valid for r in rows} == bodies
