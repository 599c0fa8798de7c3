"""The command line runs the scheduled jobs against one store."""

from __future__ import annotations

import os

from marquee.__main__ import main
from marquee.plans import modeling
from marquee.sources import jdbc
from marquee.sources.store import open_store
from marquee.streaming import refresh


def test_service_cycle(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    main(["bootstrap", "--tables", sf001, "--store", store])
    main(["ingest", "--tables", sf001, "--store", store])
    main(["evaluate", "--tables", sf001, "--store", store])
    main(["retrain", "--tables", sf001, "--store", store])
    main(["refresh", "--tables", sf001, "--store", store])
    st = open_store(store)
    assert jdbc.jdbc_read(spark, st.reporting, modeling.EVALUATION_JDBC_TABLE).count() == 1
    assert jdbc.jdbc_read(spark, st.reporting, modeling.HISTORY_JDBC_TABLE).count() \
        == spark.read.parquet(st.snapshot).count()
    assert refresh.current_recommendations(spark, st).count() > 0
    log = spark.read.parquet(st.evaluation_log).collect()
    assert len(log) == 1 and log[0].rmse >= 0
    history = spark.read.parquet(st.rec_history)
    assert history.select("prediction_timestamp").distinct().count() == 1
    assert history.count() == spark.read.parquet(st.snapshot).count() > 0
