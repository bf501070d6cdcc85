import pytest

from tests.conftest import assert_same_rows, duck, tables_dir
from tradeflow.plans import cvd


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tiered_cvd_matches_sql(spark, folder):
    d = tables_dir(folder)
    got = cvd.tiered_cvd_job(spark, d)
    assert got.columns == cvd.RESULT_COLUMNS
    assert_same_rows(got, duck(cvd.TIERED_CVD_SQL, d), key_len=2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tiered_cvd_signed_matches_sql(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(cvd.tiered_cvd_signed_job(spark, d), duck(cvd.TIERED_CVD_SIGNED_SQL, d), key_len=2)
