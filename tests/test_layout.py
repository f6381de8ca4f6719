"""Results do not depend on how the input files are laid out."""

import pytest
from pyspark.sql import functions as F

from chainscope.plans import activity, features, flows, quality, raw
from chainscope.sources.tables import LEDGER_TABLES, read_table, table_path

JOBS = [(activity, "monthly_transactions"), (flows, "top_donors"), (flows, "address_balances"),
        (features, "training_table"), (quality, "tx_count_mismatches"),
        (raw, "ledger_line_validation"), (flows, "donor_totals_gbp")]


@pytest.fixture(scope="module")
def relaid(spark, sf01, tmp_path_factory):
    """The same tables written as seven files each, rows in a different order."""
    root = str(tmp_path_factory.mktemp("relaid"))
    for name in LEDGER_TABLES:
        df = read_table(spark, sf01, name)
        df.repartition(7, F.xxhash64(*df.columns)).write.parquet(table_path(root, name))
    return root


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_same_result_on_relaid_tables(spark, sf01, relaid, module, name):
    job = getattr(module, name)
    assert sorted(job(spark, relaid).collect()) == sorted(job(spark, sf01).collect())
