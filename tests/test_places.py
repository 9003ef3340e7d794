import math
import os
import unicodedata
from collections import defaultdict

import pytest

from orderlens.plans.context import workspace
from orderlens.plans.places import capital_interior_profile


def plain(s):
    return "".join(c for c in unicodedata.normalize("NFD", (s or "").strip().lower()) if not unicodedata.combining(c))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_capital_interior_profile_equals_a_direct_count(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    ws = workspace(spark, src)
    capitals = {(plain(r.state), plain(r.city)) for r in ws.raw("capital_cities").collect()}
    home = {r.customer_id: (plain(r.customer_state), plain(r.customer_city)) for r in ws.table("customers").collect()}
    buyer = {r.order_id: r.customer_id for r in ws.table("orders").select("order_id", "customer_id").collect()}
    cells, ratios = defaultdict(list), {"capital": [], "interior": []}
    for r in ws.facts().where("order_date is not null").collect():
        urban = "capital" if home.get(buyer[r.order_id]) in capitals else "interior"
        cells[urban, r.order_date.hour // 3].append((r.order_ticket, r.freight_ratio))
        ratios[urban].append(r.freight_ratio)
    a, b = ratios.values()
    ties = defaultdict(int)
    for x in a + b:
        ties[x] += 1
    rank, at = {}, 0
    for x in sorted(ties):
        rank[x], at = at + (ties[x] + 1) / 2, at + ties[x]
    u = sum(rank[x] for x in a) - len(a) * (len(a) + 1) / 2
    n = at
    sd = math.sqrt(len(a) * len(b) / 12 * (n + 1 - sum(t**3 - t for t in ties.values()) / (n * (n - 1))))
    p = math.erfc((abs(u - len(a) * len(b) / 2) - 0.5) / sd / math.sqrt(2))
    got = capital_interior_profile(spark, src).collect()
    assert {(r.urban_class, r.slot3) for r in got} == set(cells) and len(got) == len(cells)
    mean = {k: sum(t for t, _ in v) / len(v) for k, v in cells.items()}
    for r in got:
        own = cells[r.urban_class, r.slot3]
        assert r.n_orders == len(own)
        assert r.mean_ticket == pytest.approx(mean[r.urban_class, r.slot3])
        assert r.mean_freight_ratio == pytest.approx(sum(f for _, f in own) / len(own))
        assert r.ticket_rank == 1 + sum(m > mean[r.urban_class, r.slot3] + 1e-9 for (c, _), m in mean.items() if c == r.urban_class)
        assert r.freight_u == pytest.approx(u) and r.freight_p == pytest.approx(p, rel=1e-6)
