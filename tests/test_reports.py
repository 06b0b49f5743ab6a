import pytest

from adlens.plans import reports as R
from tests.oracle import assert_matches_sql

CASES = [
    (R.region_funnel_report, R.REGION_FUNNEL_REPORT_SQL),
    (R.carrier_funnel_report, R.CARRIER_FUNNEL_REPORT_SQL),
    (R.network_funnel_report, R.NETWORK_FUNNEL_REPORT_SQL),
    (R.device_funnel_report, R.DEVICE_FUNNEL_REPORT_SQL),
    (R.os_funnel_report, R.OS_FUNNEL_REPORT_SQL),
    (R.channel_funnel_report, R.CHANNEL_FUNNEL_REPORT_SQL),
    (R.media_funnel_report, R.MEDIA_FUNNEL_REPORT_SQL),
    (R.region_funnel_strict, R.REGION_FUNNEL_STRICT_SQL),
    (R.funnel_by_province_and_carrier, R.FUNNEL_BY_PROVINCE_AND_CARRIER_SQL),
    (R.all_dimension_funnels, R.ALL_DIMENSION_FUNNELS_SQL),
    (R.all_dimension_funnels_strict, R.ALL_DIMENSION_FUNNELS_STRICT_SQL),
    (R.app_funnel_report, R.APP_FUNNEL_REPORT_SQL),
    (R.event_funnel_measures, R.EVENT_FUNNEL_MEASURES_SQL),
    (R.event_dimension_labels, R.EVENT_DIMENSION_LABELS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, data_root, tables, job, sql):
    tables_dir = f"{data_root}/{tables}"
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, job.__name__)
