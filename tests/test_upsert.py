"""Merging new ledger rows into a stored feature table."""

from decimal import Decimal

from chainscope.operators import features as feat
from chainscope.plans.features import upsert_daily_features
from chainscope.sources.daytable import DailyTable

TX = "tx_hash string, time bigint"
VOUT = "hash string, value decimal(20,8)"
BLOCKS = "time bigint, difficulty double"
DAY1, DAY2 = 1230768000, 1230768000 + 86400


def test_merge_equals_rebuild_and_reruns_are_noops(spark, tmp_path):
    d = Decimal
    # Made-up ledger: day 2 gains a transaction and a block, and an old
    # transaction of day 1 gains a late output.
    old_tx = spark.createDataFrame([("a", DAY1 + 5), ("b", DAY1 + 9)], TX)
    old_vout = spark.createDataFrame([("a", d(1)), ("b", d(2))], VOUT)
    old_blocks = spark.createDataFrame([(DAY1 + 1, 3.0)], BLOCKS)
    new_tx = spark.createDataFrame([("c", DAY2 + 7)], TX)
    new_vout = spark.createDataFrame([("c", d(4)), ("a", d(0.5))], VOUT)
    new_blocks = spark.createDataFrame([(DAY2 + 2, 5.0)], BLOCKS)
    all_tx, all_vout, all_blocks = (old_tx.unionByName(new_tx), old_vout.unionByName(new_vout),
                                    old_blocks.unionByName(new_blocks))

    table = DailyTable(spark, str(tmp_path / "features"), feat.FEATURE_COLUMNS)
    table.create(feat.build_daily_features(old_tx, old_vout, old_blocks))
    assert upsert_daily_features(table, all_tx, all_vout, all_blocks, new_tx, new_vout, new_blocks)
    versions = spark.read.parquet(table.root).count()
    assert not upsert_daily_features(table, all_tx, all_vout, all_blocks, new_tx, new_vout, new_blocks)
    assert spark.read.parquet(table.root).count() == versions

    rebuilt = feat.build_daily_features(all_tx, all_vout, all_blocks)
    assert sorted(table.current().collect()) == sorted(rebuilt.collect())
    day1 = [r for r in table.current().collect() if r["number_transactions"] == 2][0]
    assert day1["volume_transacted_btc"] == d("3.50000000")
