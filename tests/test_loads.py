"""Load jobs that write: reference SQL where the output is fixed, and whole-job properties."""

import pytest

from ledgerlake.plans import billing
from ledgerlake.sources.tables import Tables


EXPECTED_TARGETS_SQL = f"""
WITH {billing.LOAD_WINDOWS_CTE}, {billing.ENABLED_TENANTS_CTE},
t AS (SELECT lw.* FROM lw JOIN enabled USING (tenant_id)),
best AS (
  SELECT t.tenant_id, t.period_id, max(h.load_id) AS load_id FROM t JOIN load_headers h
    ON h.is_universe AND h.tenant_id = t.tenant_id AND h.period_id = t.period_id
   AND h.window_from = t.window_from AND h.window_to = t.window_to GROUP BY ALL
)
SELECT t.tenant_id, t.period_id FROM t
LEFT JOIN best b USING (tenant_id, period_id) LEFT JOIN load_headers h ON h.load_id = b.load_id
WHERE coalesce(h.state, '') <> 'COMPLETE'
  AND NOT EXISTS (SELECT 1 FROM load_headers x WHERE x.state = 'LOADING' AND x.tenant_id = t.tenant_id
                  AND x.period_id = t.period_id)
"""


FORCED_TARGETS_SQL = f"""
WITH {billing.LOAD_WINDOWS_CTE}, {billing.ENABLED_TENANTS_CTE}
SELECT lw.tenant_id, lw.period_id FROM lw JOIN enabled USING (tenant_id)
WHERE NOT EXISTS (SELECT 1 FROM load_headers x WHERE x.state = 'LOADING' AND x.tenant_id = lw.tenant_id
                  AND x.period_id = lw.period_id)
"""


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_tab_separated_export_with_header_round_trips(spark, request, which, tmp_path):
    import glob

    from ledgerlake.sources.exports import read_export, truncate_to_millis, write_export
    from ledgerlake.sources.tables import SCHEMAS

    headers = Tables(spark, request.getfixturevalue(which)).load_headers
    path = str(tmp_path / "headers_tsv")
    write_export(headers.repartition(3), path, sep="\t", header=True)
    first_lines = [open(f, encoding="utf-8").readline() for f in glob.glob(f"{path}/part-*")]
    assert first_lines and all(line.startswith("load_id\ttenant_id\t") for line in first_lines)
    back = read_export(spark, path, SCHEMAS["load_headers"], sep="\t", header=True)
    expected = truncate_to_millis(headers)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
