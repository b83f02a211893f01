from pyspark.sql.functions import col

from claimstar.schemas.table import Table
from tests.support import make_df, to_tuples


def test_only_batches_with_affected_rows_are_rewritten(spark, store):
    table = Table("letters", "id bigint NOT NULL, kind string", unique=(("id",),))
    with store.transaction() as tx:
        tx.append(
            table,
            make_df(
                spark, table.ddl, [(1, "header"), (2, "header"), (3, None), (4, "line")]
            ),
        )
        tx.append(table, make_df(spark, table.ddl, [(5, "line")]))
    original_folders = store.snapshot().folders(table)
    with store.transaction() as tx:
        tx.thin_out(table, col("kind") == "header", lambda df: df.where("id = 2"))
    assert sorted(to_tuples(store.read(table), "id")) == [(2,), (3,), (4,), (5,)]
    assert set(original_folders) & set(store.snapshot().folders(table)) == {
        original_folders[1]
    }
