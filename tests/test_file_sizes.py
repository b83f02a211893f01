from pathlib import Path

from claimstar.schemas.table import Table


def test_store_compresses_json_better_than_default_codec(spark, store, tmp_path):
    def get_parquet_size(directory):
        return sum(path.stat().st_size for path in Path(directory).rglob("*.parquet"))

    payload_expr = "to_json(named_struct('claim_id', id, 'member_id', hash(id), 'paid_amount', hash(id, 1) % 9999))"
    df = spark.range(0, 20_000, numPartitions=1).selectExpr(
        f"{payload_expr} AS payload"
    )
    df.write.parquet(str(tmp_path / "plain"))
    store.replace(Table.like("letters", df), df)
    assert get_parquet_size(store.root) < 0.7 * get_parquet_size(tmp_path / "plain")
