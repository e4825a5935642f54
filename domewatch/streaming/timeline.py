"""Track consecutive samples per host, handling out-of-order arrival.

In-order samples need only the host's latest stored sample. For late samples, the host's stored
samples from the same periods are also read, along with its first and last sample of every other
period. This finds adjacent samples across gaps of any size without keeping state in memory.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domewatch.functions.times import MINUTE_S, period_start
from domewatch.operators.ordered import with_preceding_aggregate
from domewatch.schemas import HOST_KEY
from domewatch.sources.change_log import ChangeLog
from domewatch.streaming.job import bucket, cached, period

_HOST_COLUMNS = list(HOST_KEY)


class HostTimeline:
    """Persisted sample history for all hosts. A ``sample`` is a struct of ``fields``, ``ts`` first."""

    def __init__(self, spark: SparkSession, target: str, fields: str, period_s: int):
        host_ddl = "cluster_id bigint, host string"
        sample_type = f"struct<{fields}>"
        self._period = period(F.col("sample.ts"), period_s)
        samples_schema = f"{host_ddl}, sample {sample_type}, period string"
        self._samples = ChangeLog(
            spark, f"{target}/samples", samples_schema, [*_HOST_COLUMNS, "sample"]
        )
        self._ends = _PeriodBoundaries(
            spark,
            f"{target}/ends",
            f"{host_ddl}, first {sample_type}, last {sample_type}, period string",
            _HOST_COLUMNS,
        )
        self.newest = ChangeLog(
            spark,
            f"{target}/newest",
            f"{host_ddl}, sample {sample_type}, bucket bigint",
            _HOST_COLUMNS,
            ["sample"],
        )
        self.logs = [self._samples, self._ends, self.newest]

    @contextmanager
    def adding(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the consecutive sample pairs (``earlier``, ``later``) that a batch introduces.

        ``is_late`` flags hosts whose stored samples may have new neighbours, and
        ``is_earlier_new`` flags pairs whose earlier sample is from this batch. The batch is
        persisted when the context exits. A batch replayed after a restart is treated as late data.
        """
        new_samples = batch_df.select(*_HOST_COLUMNS, "sample")
        with cached(self._hosts_of(new_samples)) as hosts:
            late_hosts = hosts.filter("is_late").select(_HOST_COLUMNS)
            stored_samples = hosts.select(*_HOST_COLUMNS, "sample").dropna()
            if not late_hosts.isEmpty():
                stored_samples = stored_samples.union(
                    self._around(
                        new_samples.join(late_hosts, _HOST_COLUMNS, "left_semi"),
                        late_hosts,
                    )
                )
            flagged_samples = new_samples.withColumn("is_new", F.lit(True)).unionByName(
                stored_samples.withColumn("is_new", F.lit(False))
            )
            deduped_samples = flagged_samples.groupBy(*_HOST_COLUMNS, "sample").agg(
                F.bool_or("is_new").alias("is_new")
            )
            with cached(deduped_samples):
                yield _pair_consecutive_samples(deduped_samples).join(
                    hosts.drop("sample"), _HOST_COLUMNS
                )
        samples_with_period = new_samples.select("*", self._period)
        self._samples.append(self._samples.current(samples_with_period))
        boundaries = samples_with_period.withColumns(
            {"first": F.col("sample"), "last": F.col("sample")}
        )
        self._ends.append(self._ends.current(boundaries))
        self.newest.append(
            self.newest.current(new_samples.select("*", bucket(_HOST_COLUMNS)))
        )

    def _hosts_of(self, new_samples: DataFrame) -> DataFrame:
        """Return each host in the batch with its latest stored ``sample`` and an ``is_late`` flag."""
        is_late = F.coalesce(F.col("earliest") <= F.col("sample"), F.lit(False))
        return (
            new_samples.groupBy(_HOST_COLUMNS)
            .agg(F.min("sample").alias("earliest"))
            .join(self.newest.read(), _HOST_COLUMNS, "left")
            .select(*_HOST_COLUMNS, "sample", is_late.alias("is_late"))
        )

    def _around(self, samples: DataFrame, hosts: DataFrame) -> DataFrame:
        """Return the stored samples for ``hosts`` that could be adjacent to ``samples``."""
        periods = samples.select(*_HOST_COLUMNS, self._period).distinct()
        stored_samples = self._samples.versions.read(
            self._samples.versions.partitions_of(periods)
        )
        same_period_samples = stored_samples.join(
            periods, periods.columns, "left_semi"
        ).select(*_HOST_COLUMNS, "sample")
        boundaries = self._ends.current(
            self._ends.versions.read().join(hosts, _HOST_COLUMNS, "left_semi")
        )
        return same_period_samples.union(
            boundaries.select(*_HOST_COLUMNS, F.explode(F.array("first", "last")))
        )


class _PeriodBoundaries(ChangeLog):
    """The ``first`` and ``last`` sample per host and period. Versions are merged, not superseded."""

    def current(self, versions: DataFrame) -> DataFrame:
        boundary_aggs = F.min("first").alias("first"), F.max("last").alias("last")
        return (
            versions.groupBy(*_HOST_COLUMNS, "period")
            .agg(*boundary_aggs)
            .select(self.schema.names)
        )


def _pair_consecutive_samples(samples: DataFrame) -> DataFrame:
    with_previous = with_preceding_aggregate(
        samples,
        "before",
        F.struct("sample", "is_new"),
        keys=_HOST_COLUMNS,
        order=["sample"],
        block=period_start(F.col("sample.ts"), MINUTE_S),
    )
    return with_previous.filter(
        "before IS NOT NULL AND (is_new OR before.is_new)"
    ).select(
        *_HOST_COLUMNS,
        F.col("before.sample").alias("earlier"),
        F.col("sample").alias("later"),
        F.col("before.is_new").alias("is_earlier_new"),
    )
