from claimstar.defaults import AS_OF
from claimstar.plans.copies import SOURCE_COPIES
from claimstar.plans.upkeep import ARCHIVE_TABLES, archive_old_claims
from claimstar.schemas.source import CLAIM_LINES, CLAIMS
from tests.support import (
    FakeWarehouse,
    fill_missing_columns,
    make_df,
    settings,
    count_shuffle_records,
)


def test_archiving_does_not_shuffle_lines_of_retained_claims(spark, store):
    old_claim = {
        "claim_id": "0",
        "service_date": "2020-01-01",
        "processed_date": "2020-01-02",
    }
    warehouse = FakeWarehouse(
        spark,
        fact_claim=[old_claim],
        fact_claim_line=[{**old_claim, "claim_line_number": 1}],
    )
    claims_df = make_df(
        spark, "claim_id string, service_date date, processed_date date", [old_claim]
    )
    lines_df = spark.range(50_000).selectExpr("string(id) AS claim_id")
    store.replace(SOURCE_COPIES[CLAIMS], fill_missing_columns(CLAIMS, claims_df))
    store.replace(
        SOURCE_COPIES[CLAIM_LINES], fill_missing_columns(CLAIM_LINES, lines_df)
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), store.transaction() as tx:
        assert (
            count_shuffle_records(
                spark, lambda: archive_old_claims(tx, warehouse, AS_OF)
            )
            < 1000
        )
    assert [
        store.read(tables[CLAIM_LINES]).count()
        for tables in (ARCHIVE_TABLES, SOURCE_COPIES)
    ] == [1, 49_999]
