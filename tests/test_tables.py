"""Tables partitioned by batch: each write replaces its own batch alone."""

from paddock.sources.tables import TableStore
from support import rows_of


def test_batches_replace_themselves(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/t")
    columns = "id bigint, v string"
    assert not store.exists("x") and not store.has_data("x")
    assert store.create("x", spark.createDataFrame([], columns).schema)
    assert store.exists("x") and not store.has_data("x") and store.read("x").columns == ["id", "v"]
    one, two = spark.createDataFrame([(1, "a"), (2, None)], columns), spark.createDataFrame([(3, "c")], columns)
    store.write("x", one, batch="1")
    store.write("x", two, batch="2")
    store.write("x", two, batch="2")
    assert sorted(rows_of(store.read("x").select("id"))) == [(1,), (2,), (3,)]
    store.write("x", one.filter("false"), batch="1")
    assert rows_of(store.read("x")) == [(3, "c")]
