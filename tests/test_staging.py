from claimstar.runtime.execution import stage


def test_stage_persists_serialized_blocks_and_leaves_spark_conf_unchanged(spark):
    original_conf = spark.conf.getAll
    with stage(spark.range(1000).selectExpr("string(id) AS id")) as staged_df:
        assert (
            staged_df.storageLevel.useDisk and not staged_df.storageLevel.deserialized
        )
        assert staged_df.distinct().count() == 1000
        assert spark.conf.getAll == original_conf
