from __future__ import annotations

import pytest

from ledgerlake import jobs
from ledgerlake.plans import features, registry
from tests.oracle import assert_same

CASES = [
    ("clean_registry", registry.CLEAN_REGISTRY_SQL),
    ("control_flags", registry.CONTROL_FLAGS_SQL),
    ("strip_non_ascii", registry.STRIP_NON_ASCII_SQL),
    ("profit_features", features.PROFIT_FEATURES_SQL),
    ("sector_totals_by_period", features.SECTOR_TOTALS_BY_PERIOD_SQL),
    ("company_growth_rates", features.COMPANY_GROWTH_RATES_SQL),
    ("sector_quarter_growth", features.SECTOR_QUARTER_GROWTH_SQL),
    ("profit_features_forecast", features.PROFIT_FEATURES_FORECAST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert assert_same(getattr(jobs, name)(spark, root), sql, root) > 0


def _python_slug(text):
    import re
    import unicodedata

    if text is None:
        return None
    s = text.lower().strip()
    s = unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    return re.sub(r"\s+", "_", s)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_code_table_and_slugs_match_python(spark, request, which):
    import pyarrow.parquet as pq

    root = request.getfixturevalue(which)
    codes = pq.read_table(f"{root}/account_codes.parquet").to_pylist()
    got = sorted(tuple(r) for r in jobs.clean_code_table(spark, root).collect())
    expected = sorted((str(c["codigo"]), _python_slug(c["tipo"]), c["demonstracao"], c["ordem"]) for c in codes)
    assert got == expected
    names = {r.ds_conta: r.slug for r in jobs.slugify_account_names(spark, root).collect()}
    described = set()
    for table in ("itr_dre", "itr_bpa", "itr_bpp", "dfp_dre", "itr_dfc_mi"):
        described |= {d for d in pq.read_table(f"{root}/{table}.parquet", columns=["DS_CONTA"]).column(0).to_pylist() if d is not None}
    assert names.keys() == described
    assert all(names[d] == _python_slug(d) for d in described)
