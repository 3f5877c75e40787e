"""The running-spend stream on files landed by the test: restart without
double counting."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cubestat.streaming import spend_totals
from tests.oracle import assert_same

TOTALS_SQL = """
SELECT cifid, vendor, sum(amount) AS total_amount, count(*) AS n_rows,
       max(loaded_at) AS last_loaded_at
FROM card_txns
WHERE CASE WHEN regexp_full_match(trim(tran_date), '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
           THEN try_strptime(trim(tran_date), '%d-%b-%Y')::DATE END IS NOT NULL
  AND amount IS NOT NULL
GROUP BY cifid, vendor
"""


def test_restart(spark, sf001):
    run = tempfile.mkdtemp(prefix="stream-")
    landing, ckpt, sink = f"{run}/landing", f"{run}/ckpt", f"{run}/sink"
    txns = spark.read.parquet(f"{sf001}/card_txns.parquet")
    years = sorted(r[0] for r in txns.select(F.year("loaded_at")).distinct().collect())
    half = len(years) // 2
    for y in years[:half]:
        txns.filter(F.year("loaded_at") == y).coalesce(1).write.mode("append").parquet(landing)
    spend_totals.run_spend_totals(spark, landing, ckpt, sink)
    # A restart with nothing new changes nothing.
    spend_totals.run_spend_totals(spark, landing, ckpt, sink)
    for y in years[half:]:
        txns.filter(F.year("loaded_at") == y).coalesce(1).write.mode("append").parquet(landing)
    spend_totals.run_spend_totals(spark, landing, ckpt, sink)
    assert_same(spend_totals.latest_totals(spark, sink), sf001, TOTALS_SQL)
