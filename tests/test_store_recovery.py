import uuid

import pytest
from pyspark.sql import functions as F

from barsmith import store

SCHEMA = "id LONG, value LONG, part STRING"


def merge(spark, name, rows, batch):
    frame = spark.createDataFrame(rows, SCHEMA)
    return store.merge_latest(frame, name, SCHEMA, ["id"], [F.col("value").desc()], ["part"], batch)


def test_a_stopped_replacement_is_finished_by_the_next_merge(spark, monkeypatch):
    name = f"recovery_{uuid.uuid4().hex}"
    store.create_keyed_table(spark, name, SCHEMA, ["part"])
    assert merge(spark, name, [(i, 1, "ab"[i % 2]) for i in range(20)], "first")
    place = store.table_location(spark, name)

    def stop(*args):  # as if the run ended after the old partition was deleted and before the new one was in place
        spark.createDataFrame([(99, 0, "a")], SCHEMA).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(place)
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        real, calls = store.finish_replacements, []
        m.setattr(store, "finish_replacements", lambda *a: real(*a) if not calls and not calls.append(1) else stop())
        with pytest.raises(KeyboardInterrupt):
            merge(spark, name, [(0, 2, "a"), (50, 1, "a")], "second")
    assert store.read_stored(spark, name, SCHEMA).count() == 11
    assert merge(spark, name, [(0, 2, "a"), (50, 1, "a")], "second")
    assert not merge(spark, name, [(0, 2, "a"), (50, 1, "a")], "second")
    rows = {(r.id, r.value, r.part) for r in store.read_stored(spark, name, SCHEMA).collect()}
    assert rows == {(i, 1, "ab"[i % 2]) for i in range(1, 20)} | {(0, 2, "a"), (50, 1, "a")}
