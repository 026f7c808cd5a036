from vitalflow.operators import privacy
from vitalflow.sources.tables import refresh_table


def test_masked_keeps_rows_and_privileged_sees_raw(spark):
    df = spark.createDataFrame([("AA:BB:CC:DD:EE:01", 1), ("AA:BB:CC:DD:EE:02", 2), (None, 3)],
                               "mac_address string, n int")
    masked = privacy.masked(df, ["analysts"]).collect()
    assert [r.mac_address for r in masked] == ["AA:BB:CC:XX:XX:XX", "AA:BB:CC:XX:XX:XX", None]
    assert privacy.masked(df, ["data_engineers"]).collect() == df.collect()
    assert privacy.masked(df, ("admins",)).count() == df.count() == 3


def test_tags_persist_in_stored_schema(spark, database):
    df = spark.createDataFrame([("1", "aa")], "user_id string, mac_address string")
    stored = refresh_table(privacy.tag_columns(df, "users"), f"{database}.users")
    meta = {f.name: f.metadata for f in stored.schema.fields}
    assert meta["mac_address"] == {"pii": True, "sensitivity": "high", "data_class": "device_identifier"}
    assert meta["user_id"] == {}
    tags = privacy.column_tags(spark, {"users": stored}).collect()
    assert [(t.table_name, t.column_name, t.data_class) for t in tags] == [("users", "mac_address", "device_identifier")]
    counted = privacy.column_tags(spark, {"users": stored}, with_counts=True).collect()
    assert [(t.column_name, t.non_null_values) for t in counted] == [("mac_address", 1)]


def test_profile_tags_cover_nine_columns():
    assert len(privacy.COLUMN_TAGS["user_profile"]) == 9
    assert sum(len(v) for v in privacy.COLUMN_TAGS.values()) == 13


def test_sql_mask_function(spark):
    privacy.register_mask_function(spark, ["analysts"])
    assert spark.sql("SELECT mask_mac_address('12:34:56:78:9A:BC') AS m").first().m == "12:34:56:XX:XX:XX"
    privacy.register_mask_function(spark, ["admins"])
    assert spark.sql("SELECT mask_mac_address('12:34:56:78:9A:BC') AS m").first().m == "12:34:56:78:9A:BC"
