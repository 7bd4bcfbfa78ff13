"""The published customer table against a plain search for the finest shared area."""

from __future__ import annotations

import hashlib
import hmac
import re
from collections import Counter, defaultdict

import pytest

from adwarehouse.operators import subjects
from adwarehouse.plans import sharing
from adwarehouse.plans.warehouse import Warehouse
from adwarehouse.sources.log import read_log
from tests.conftest import data

SECRET = b"a secret made up for the tests"


def plain_areas(rows, k):
    """The area of each row, or None where it is withheld."""
    left, area = set(range(len(rows))), {}
    for digits in (6, 4, 2, 0):
        groups = defaultdict(set)
        for i in left:
            code = rows[i].area_code or ""
            if digits == 0 or re.fullmatch("[0-9]{6}", code):
                groups[code[:digits], rows[i].age_range, rows[i].gender].add(i)
        for (cut, *_), members in groups.items():
            if len({rows[i].device_num for i in members}) >= k:
                area |= dict.fromkeys(members, cut)
        left -= area.keys()
    return [area.get(i) for i in range(len(rows))]


@pytest.mark.parametrize("sample, k", [("odd", 20), ("sf0.001", 3)])
def test_every_published_group_is_shared_by_enough_devices(spark, scratch_dir, sample, k):
    customer = subjects.dw_customer(read_log(spark, data(f"{sample}/delivery_log.parquet")), 2026)
    rows = [r for r in subjects.with_age_range(customer).collect() if r.device_num]
    wh = Warehouse(spark, f"shared_{k}", f"{scratch_dir}/shared")
    token = lambda device: hmac.new(SECRET, device.encode(), hashlib.sha256).hexdigest()
    areas = plain_areas(rows, k)
    expected = Counter((token(r.device_num), r.device_type, r.sources, r.channels, area, r.age_range, r.gender, r.bdp_day)
                       for r, area in zip(rows, areas) if area is not None)
    for _ in range(2):
        out = sharing.publish_customers(wh, customer, SECRET, k)
        assert Counter(tuple(r) for r in out.collect()) == expected and len({a for a in areas if a}) > 1
    counts = wh.read("shared_customers_withheld").agg({"published": "sum", "withheld": "sum"}).first()
    assert (counts["sum(published)"], counts["sum(withheld)"]) == (sum(expected.values()), areas.count(None))


def test_short_secrets_are_refused():
    with pytest.raises(ValueError):
        sharing.keyed_token("device_num", b"short")
