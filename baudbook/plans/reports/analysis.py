"""End-to-end pipeline that reads records and a lookup and writes three reports under one run id."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baudbook.plans.reports.counts import sum_over_states, aggregate_durations
from baudbook.plans.reports.views import publish_views
from baudbook.sinks.reports import (
    ENRICHED,
    STARTS_PER_STATE,
    STARTS_PER_YEAR,
    ReportRun,
)
from baudbook.sources.lookup import read_lookup
from baudbook.sources.records import read_records
from baudbook.storage.scratch import materialize


class Reports(NamedTuple):
    """A run's reports as read back from storage, plus the enriched report's `totals`."""

    enriched: DataFrame
    totals: DataFrame
    per_year: DataFrame
    per_state: DataFrame

    def summary(self) -> DataFrame:
        """Return both count reports, plus the enriched report's boards and durations per state."""
        per_state = self.totals.groupBy(
            F.lit(ENRICHED.name).alias("report"), "state_code"
        ).agg(
            F.sum("boards").alias("boards"),
            F.coalesce(F.sum("duration_sum"), F.lit(0)).alias("duration_sum"),
        )
        return self._count_lines().unionByName(per_state, allowMissingColumns=True)

    def lines_per_year(self) -> DataFrame:
        """Return line and board counts per report and start year."""
        enriched = self.totals.select(
            F.lit(ENRICHED.name).alias("report"), "start_year", "boards"
        )
        return (
            self._count_lines()
            .withColumn("lines", F.lit(1))
            .unionByName(
                enriched.withColumn("lines", F.col("boards")), allowMissingColumns=True
            )
            .groupBy("report", "start_year")
            .agg(F.sum("lines").alias("line_count"), F.sum("boards").alias("boards"))
        )

    def _count_lines(self) -> DataFrame:
        per_state = self.per_state.select(
            F.lit(STARTS_PER_STATE.name).alias("report"), "*"
        )
        per_year = self.per_year.select(
            F.lit(STARTS_PER_YEAR.name).alias("report"), "*"
        )
        combined = per_state.unionByName(per_year, allowMissingColumns=True)
        return combined.withColumnRenamed("starts", "boards")


def analyse_files(
    spark: SparkSession, records_path: str, lookup_path: str, run: ReportRun
) -> Reports:
    """Read JSON-lines records and a CSV lookup, publish them as views, and write the reports."""
    enriched = publish_views(
        read_records(spark, records_path), read_lookup(spark, lookup_path)
    )
    return write_reports(enriched, run)


def write_reports(enriched: DataFrame, run: ReportRun) -> Reports:
    """Write the three reports, reading the input once.

    All aggregates are computed in one pass over the stored enriched report, so they stay consistent
    with it even if records are appended during the run or before an interrupted run is resumed.
    """
    run.check_free(ENRICHED, STARTS_PER_YEAR, STARTS_PER_STATE)
    stored_records = run.write(ENRICHED, enriched)
    totals = materialize(aggregate_durations(stored_records))
    totals_with_start = totals.filter(F.col("start_year").isNotNull())
    per_state = totals_with_start.select(
        *STARTS_PER_STATE.order, F.col("boards").alias("starts")
    )
    return Reports(
        enriched=stored_records,
        totals=totals,
        per_year=run.write(STARTS_PER_YEAR, sum_over_states(per_state)),
        per_state=run.write(STARTS_PER_STATE, per_state),
    )
