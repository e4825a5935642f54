import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from domewatch.llm.frames import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, map_slices


@pytest.mark.parametrize(
    ("chosen", "expected"), [(None, BATCH_BYTES), (1 << 20, 1 << 20)]
)
def test_default_batch_size_limit_applies_unless_session_overrides_it(
    spark, chosen, expected
):
    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_BYTES_CONFIG_KEY, chosen)
    texts_df = session.range(0, 100, numPartitions=1).select(
        F.repeat(F.lit("x"), 10**5).alias("text")
    )
    result_df = map_slices(
        texts_df, lambda batch: pa.record_batch({"n": [batch.num_rows]}), "n long"
    )
    batch_sizes = [row.n for row in result_df.collect()]
    assert sum(batch_sizes) == 100 and max(batch_sizes) == (11 if chosen else 20)
    assert int(session.conf.get(BATCH_BYTES_CONFIG_KEY)) == expected
