import re

from claimstar.operators.constraints import find_orphan_references
from tests.support import get_physical_plan, to_tuples


def test_int_and_bigint_foreign_keys_are_aggregated_on_two_numeric_columns(spark):
    df = spark.range(4).selectExpr(
        "int(nullif(id, 0)) AS day", "id + 5000000000 AS claim", "id AS code"
    )
    parents = {"day": df.where("day < 3"), "claim": df.where("code > 0"), "code": df}
    orphans = find_orphan_references(df, parents)
    assert re.search(r"keys=\[number#\d+, value#\d+L\]", get_physical_plan(orphans))
    assert sorted(to_tuples(orphans)) == [("claim", "5000000000", 1), ("day", "3", 1)]
