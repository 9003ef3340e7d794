"""Loaded tables: replaced by every load, found from any session, refused without a folder."""

import pytest

from orderlens.plans import context, loading


def test_a_load_replaces_the_tables_of_a_source_known_by_path_alone(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(context, "_fingerprint", lambda source_dir: ())  # as for a remote store
    names = spark.read.parquet(f"{data_dir}/sf0.001/category_names.parquet").dropDuplicates(["product_category_name"]).dropna()
    source = str(tmp_path / "extracts")
    names.orderBy("product_category_name").limit(3).write.parquet(f"{source}/category_names.parquet")
    before = loading.ingest_category_names(spark, source)
    assert before.count() == 3
    names.orderBy("product_category_name").limit(5).write.mode("overwrite").parquet(f"{source}/category_names.parquet")
    spark.catalog.refreshByPath(source)
    assert context.workspace(spark, source).table("category_translation").count() == 3
    assert loading.ingest_category_names(spark, source).count() == 5
    assert context.workspace(spark, source).table("category_translation").count() == 5
    assert context.current_table(spark, source, "category_translation").count() == 5
    assert before.count() == 3  # readers of the earlier version are not disturbed
    with pytest.raises(ValueError, match="has not been loaded"):
        context.current_table(spark, source, "orders")


def test_without_a_shared_folder_loads_fail_and_results_warn(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(context, "shared_dir", lambda spark: None)
    ws = context.Workspace(spark, str(tmp_path))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ws.reload(["orders"])
    with pytest.warns(UserWarning, match="not written"):
        assert ws.save_result("numbers", spark.range(2)).count() == 2
