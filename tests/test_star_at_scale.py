import pytest

from starmart.plans import queries as q
from starmart.plans import reference_sql as ref
from tests.compare import assert_same

CASES = [
    ("top_countries", ref.TOP_COUNTRIES_SQL),
    ("sales_detail", ref.SALES_DETAIL_SQL),
    ("star_join", ref.STAR_JOIN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_at_sf0_01(spark, sf001, name, sql):
    assert_same(getattr(q, name)(spark, sf001), sf001, sql)
