"""Cluster the fact tables so common filters skip most files. In Parquet, data skipping replaces indexes."""

from functools import partial

from claimstar.runtime.execution import run_in_parallel
from claimstar.schemas.star import FACT_CLAIM, FACT_CLAIM_LINE
from claimstar.schemas.table import Table
from claimstar.sources.store import Transaction

# Rows are clustered by these columns within each service year partition.
CLUSTERING_COLUMNS = {
    FACT_CLAIM: ("provider_key", "date_key"),
    FACT_CLAIM_LINE: ("diagnosis_key", "date_key"),
}


def cluster_facts(tx: Transaction) -> None:
    """Rewrite both fact tables, compacting their appended batches into one partition per service year.

    Each file covers a narrow range of the clustering columns, so readers can skip it using min/max
    statistics. The surrogate key is the last sort column, which lets the range partitioner split a
    skewed provider or diagnosis across tasks.
    """

    def cluster_table(fact: Table) -> None:
        sort_columns = (*fact.partition_by, *CLUSTERING_COLUMNS[fact], fact.key)
        tx.replace(
            fact,
            tx.read(fact)
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns),
        )

    run_in_parallel(
        tx.spark,
        [partial(cluster_table, fact) for fact in CLUSTERING_COLUMNS if tx.holds(fact)],
    )
