"""The network of operators who ran boards together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baudbook.functions.boards import persons
from baudbook.operators.centrality import page_rank


def rank_operators(records: DataFrame, iterations: int = 20) -> DataFrame:
    """Return the PageRank of each `person` listed as a co-operator on at least one record."""
    operator_groups = records.filter(F.col("sysop").contains(",")).select(
        persons().alias("members")
    )
    return page_rank(operator_groups, iterations).withColumnRenamed("node", "person")
