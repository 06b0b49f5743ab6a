import pytest

from adlens.plans import tags as G
from tests.oracle import assert_matches_sql

CASES = [
    (G.ad_type_tags, G.AD_TYPE_TAGS_SQL),
    (G.ad_name_tags, G.AD_NAME_TAGS_SQL),
    (G.app_tags, G.APP_TAGS_SQL),
    (G.channel_tags, G.CHANNEL_TAGS_SQL),
    (G.os_tags, G.OS_TAGS_SQL),
    (G.network_tags, G.NETWORK_TAGS_SQL),
    (G.carrier_tags, G.CARRIER_TAGS_SQL),
    (G.keyword_tags, G.KEYWORD_TAGS_SQL),
    (G.location_tags, G.LOCATION_TAGS_SQL),
    (G.business_area_tags, G.BUSINESS_AREA_TAGS_SQL),
    (G.event_tags, G.EVENT_TAGS_SQL),
    (G.event_keywords, G.EVENT_KEYWORDS_SQL),
    (G.event_stop_keywords, G.EVENT_STOP_KEYWORDS_SQL),
    (G.stop_word_list, G.STOP_WORD_LIST_SQL),
    (G.app_dictionary_entries, G.APP_DICTIONARY_ENTRIES_SQL),
    (G.app_dictionary_entries_keep_trailing, G.APP_DICTIONARY_ENTRIES_KEEP_TRAILING_SQL),
    (G.event_app_names, G.EVENT_APP_NAMES_SQL),
    (G.unresolved_app_ids, G.UNRESOLVED_APP_IDS_SQL),
    (G.app_name_tags, G.APP_NAME_TAGS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tag_job_matches_reference_sql(spark, data_root, tables, job, sql):
    tables_dir = f"{data_root}/{tables}"
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, job.__name__)
