import pytest

from tests.conftest import assert_same_rows, duck, tables_dir
from tradeflow.plans import consolidate, ingest
from tradeflow.plans.cvd import tiered_sql
from tradeflow.plans.dedupe import DEDUPE_TRADES_SQL
from tradeflow.plans.staged import STAGED_TRADE_NUMERICS_SQL
from tradeflow.plans.transitions import TIER_TRANSITIONS_SQL, tier_transitions_job

COLUMNS = 'exchange, symbol, "timestamp", local_timestamp, id, side, price, amount, source_file'


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_raw_files_to_tiered_cvd(spark, folder):
    d = tables_dir(folder)
    expected = duck(tiered_sql(source=f"({ingest.INGEST_TRADES_SQL})", keys=["source_file"]), d)
    assert_same_rows(consolidate.raw_files_tiered_cvd_job(spark, d), expected, key_len=3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_trade_once(spark, folder):
    d = tables_dir(folder)
    staged = (f"SELECT *, regexp_replace(staged_file, '^staging/', '') || '.gz' AS source_file "
              f"FROM ({STAGED_TRADE_NUMERICS_SQL})")
    union = " UNION ALL ".join(f"SELECT {COLUMNS} FROM {source}" for source in
                               ("market_trades", f"({ingest.INGEST_TRADES_SQL})", f"({staged})"))
    expected = duck(DEDUPE_TRADES_SQL.replace("FROM market_trades", f"FROM ({union})"), d)
    assert_same_rows(consolidate.consolidate_trades_job(spark, d), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tier_transitions(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(tier_transitions_job(spark, d), duck(TIER_TRANSITIONS_SQL, d), key_len=3)
