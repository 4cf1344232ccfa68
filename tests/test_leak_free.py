"""The leak-free base table: records after the anchor month may change only the label."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.plans import abt
from panelforge.plans.common import price_index, records
from panelforge.spec import BANK_PANEL

KEEP = {"client_id", "Month", "src_row", "loaded_at", "Target", "CreditCard_CoBranding", "Package_Active"}


def _perturb_after_anchor(df):
    """Triple every number and overwrite every text after the anchor (made-up values)."""
    later = F.col("Month") > F.lit(BANK_PANEL.anchor)
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in KEEP:
            out.append(c)
        elif isinstance(f.dataType, (T.DoubleType, T.LongType)):
            out.append(F.when(later, c * 3 + 1).otherwise(c).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(F.when(later, F.lit("changed later")).otherwise(c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def test_later_months_change_only_the_label(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    recs = records(spark, data_dir)
    prices = price_index(spark, data_dir)
    opts = abt.AbtOptions(leak_free=True)
    before = abt.build_abt(recs, prices, BANK_PANEL, opts).drop("TGT")
    after = abt.build_abt(_perturb_after_anchor(recs), prices, BANK_PANEL, opts).drop("TGT")
    assert before.count() == after.count() > 0
    assert before.exceptAll(after).count() == 0
    assert after.exceptAll(before).count() == 0
