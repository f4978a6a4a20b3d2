import json

import pytest

from ledgerline.plans import customers
from oracle import assert_same, duck_rows


@pytest.mark.parametrize("base", ["sf001", "odd_dir"])
def test_customers_by_region(spark, request, base):
    d = request.getfixturevalue(base)
    assert_same(customers.customers_by_region(spark, d), customers.CUSTOMERS_BY_REGION_SQL, d)


def test_regions_nest_their_nations(spark, sf001, tmp_path):
    out = customers.regions_with_nations(spark, sf001, out_dir=str(tmp_path)).collect()
    _, nations = duck_rows("SELECT n_regionkey, n_nationkey, n_name FROM nation", sf001)
    _, regions = duck_rows("SELECT r_regionkey, r_name FROM region", sf001)
    assert sorted(r.regionkey for r in out) == sorted(k for k, _ in regions)
    for row in out:
        doc = json.loads(row.json)
        want = sorted((k, n) for rk, k, n in nations if rk == row.regionkey)
        assert [(x["key"], x["name"]) for x in doc["nations"]] == want
        assert row.n_nations == len(want)
