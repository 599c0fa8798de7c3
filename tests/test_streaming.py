"""Streaming jobs: batch-split independence, restarts, replays and the inbox."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from marquee.sources import files, jdbc


@pytest.fixture(scope="module")
def split_tables(sf001, tmp_path_factory):
    """The sf0.001 tables with the submissions split into four landed files."""
    folder = tmp_path_factory.mktemp("split-tables")
    for name in os.listdir(sf001):
        if name != "rating_submissions.parquet":
            os.symlink(os.path.join(sf001, name), folder / name)
    table = pq.read_table(os.path.join(sf001, "rating_submissions.parquet"))
    step = (table.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(table.slice(i * step, step), folder / f"rating_submissions-{i:04d}.parquet")
    return str(folder)


def test_history_and_stream_sums_add_up(spark, sf001):
    import numpy as np

    from marquee.operators import cleaning, model
    from marquee.plans.cleaning import valid_history
    from marquee.streaming import refresh

    valid = valid_history(spark, sf001)
    fitted = model.fit_factor_model(valid)
    stream = cleaning.accepted_submissions(
        spark.read.parquet(os.path.join(sf001, "rating_submissions.parquet"))) \
        .select(*cleaning.RATING_COLUMNS)
    items, rank = fitted.itemFactors, fitted.rank
    parts = refresh.add_equations(refresh.normal_equations(valid, items, rank),
                                  refresh.normal_equations(stream, items, rank)).toPandas()
    whole = refresh.normal_equations(valid.unionByName(stream), items, rank).toPandas()
    parts = parts.sort_values("userId").reset_index(drop=True)
    whole = whole.sort_values("userId").reset_index(drop=True)[parts.columns]
    assert (parts.userId.values == whole.userId.values).all()
    assert np.allclose(parts.drop(columns="userId").values, whole.drop(columns="userId").values)
