from claimstar.plans.facts import stage_lines
from claimstar.schemas.source import CLAIM_LINES
from claimstar.schemas.star import FACT_CLAIM_LINE
from tests.support import (
    FakeWarehouse,
    fill_missing_columns,
    settings,
    count_shuffle_records,
)


class LargeFakeWarehouse(FakeWarehouse):
    def holds(self, table):
        return True

    def read(self, table):
        if table is FACT_CLAIM_LINE:
            return fill_missing_columns(
                table,
                self.spark.range(-200_000, 1).selectExpr("string(id) AS claim_id"),
            )
        return super().read(table)


def test_incremental_load_shuffles_claim_lines_once(spark):
    lines = spark.range(50_000).selectExpr(
        "string(id div 100) AS claim_id", "id % 100 AS line_number"
    )
    claims = spark.range(500).selectExpr("string(id) AS claim_id")
    counts = []

    def count_staged_lines():
        counts.append(
            stage_lines(
                LargeFakeWarehouse(spark),
                fill_missing_columns(CLAIM_LINES, lines),
                claims,
            ).count()
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert count_shuffle_records(spark, count_staged_lines) < 60_000
    assert counts == [49_999]
