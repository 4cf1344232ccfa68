"""Client jobs that SQL does not state, and jobs on panels at the edges: empty, or with missing keys."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.plans import client_jobs, panel_jobs, profile_jobs
from panelforge.plans.common import records
from panelforge.sources.tables import read_panel
from panelforge.spec import OPERATION_FIELDS
from tests.oracle import assert_same


def test_channel_reach(spark, sf_mid):
    got = {(r.channel, r.from_month, r.to_month): r.clients for r in client_jobs.channel_reach(spark, sf_mid).collect()}
    panel = read_panel(spark, sf_mid).select("client_id", "Month", *OPERATION_FIELDS).toPandas()
    months = sorted(panel["Month"].unique())
    assert len(got) == len(OPERATION_FIELDS) * len(months) * (len(months) + 1) // 2
    for (channel, first, last), clients in got.items():
        used = panel[(panel["Month"] >= first) & (panel["Month"] <= last) & (panel[channel] > 0)]
        assert clients == pytest.approx(used["client_id"].nunique(), rel=0.05)


def test_segments(spark, sf_mid):
    rows = client_jobs.client_segments(spark, sf_mid).toPandas()
    sizes = rows.groupby("segment").size()
    assert list(sizes.index) == [1, 2, 3, 4, 5, 6] and (sizes.diff().dropna() <= 0).all()
    again = client_jobs.client_segments(spark, sf_mid).toPandas()
    assert rows.sort_values("client_id").reset_index(drop=True).equals(again.sort_values("client_id").reset_index(drop=True))

    fields = [*client_jobs.OPERATION_FIELDS, *client_jobs.TRANSACTION_FIELDS]
    panel = records(spark, sf_mid, fields).where(F.col("Month") <= F.lit(client_jobs.SPEC.anchor)).toPandas()
    means = panel.groupby("client_id")[fields].mean().fillna(0).loc[rows["client_id"]]
    points = ((means - means.mean()) / means.std(ddof=0)).to_numpy()
    centres = np.stack([points[rows["segment"] == s].mean(axis=0) for s in sizes.index])
    away = np.linalg.norm(points[:, None] - centres, axis=2)
    own = away[np.arange(len(rows)), rows["segment"] - 1]
    assert np.allclose(own, rows["distance"]) and (own <= 1.01 * away.min(axis=1)).all()


def test_history_gives_back_every_month(spark, sf_mid):
    recs = records(spark, sf_mid, client_jobs.ATTRIBUTES).select("client_id", "Month", *client_jobs.ATTRIBUTES)
    found = client_jobs.attributes_as_of(client_jobs.client_history_intervals(spark, sf_mid), recs.select("client_id", "Month"))
    assert found.exceptAll(recs).isEmpty() and recs.exceptAll(found).isEmpty()


@pytest.fixture(scope="module")
def edge_panels(spark, sf_small, tmp_path_factory):
    """An empty panel, and one with missing labels and a value beyond 64-bit integers."""
    panel, root = read_panel(spark, sf_small), tmp_path_factory.mktemp("panels")
    panel.limit(0).coalesce(1).write.parquet(f"{root}/empty/customer_months.parquet")
    odd = panel.withColumn("Target", F.when(F.col("client_id") % 3 > 0, F.col("Target"))).withColumn(
        "CreditCard_Payment_External", F.lit(1e30))
    odd.write.parquet(f"{root}/unlabelled/customer_months.parquet")
    return root


EDGE_JOBS = [
    (profile_jobs.count_unique_values, profile_jobs.COUNT_UNIQUE_VALUES_SQL),
    (profile_jobs.describe_numeric_columns, profile_jobs.DESCRIBE_NUMERIC_COLUMNS_SQL),
    (profile_jobs.month_target_stats, profile_jobs.MONTH_TARGET_STATS_SQL),
    (profile_jobs.normalize_types, profile_jobs.NORMALIZE_TYPES_SQL),
    (panel_jobs.cohort_funnel, panel_jobs.COHORT_FUNNEL_SQL),
    (client_jobs.time_to_conversion, client_jobs.TIME_TO_CONVERSION_SQL),
    (client_jobs.encode_conversion_rates, client_jobs.ENCODE_CONVERSION_RATES_SQL),
    (client_jobs.product_suggestions, client_jobs.PRODUCT_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize("panel", ["empty", "unlabelled"])
@pytest.mark.parametrize("job,sql", EDGE_JOBS, ids=[j.__name__ for j, _ in EDGE_JOBS])
def test_panels_at_the_edge(spark, edge_panels, panel, job, sql):
    assert_same(job(spark, f"{edge_panels}/{panel}"), f"{edge_panels}/{panel}", sql)
