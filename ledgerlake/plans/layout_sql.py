"""Reference SQL of the layout jobs (DuckDB dialect, tables registered under their names).

Each edit phase is written as common table expressions over an input
relation, so the whole migration is the phases chained in order.
"""

from __future__ import annotations

COLS = "tenant_id, report_id, group_name, ordinal, field, header, visible, created_by"


def _key(a: str, b: str, field_a: str = "field", field_b: str = "field") -> str:
    return (f"{a}.tenant_id = {b}.tenant_id AND {a}.report_id = {b}.report_id "
            f"AND lower(rtrim({a}.group_name)) = lower(rtrim({b}.group_name)) "
            f"AND lower(rtrim({a}.{field_a})) = lower(rtrim({b}.{field_b}))")


def _group(a: str, b: str) -> str:
    return (f"{a}.tenant_id = {b}.tenant_id AND {a}.report_id = {b}.report_id "
            f"AND lower(rtrim({a}.group_name)) = lower(rtrim({b}.group_name))")


def _per_key(kind: str, order: str, field: str = "field") -> str:
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, report_id, "
            f"lower(rtrim(group_name)), lower(rtrim({field})) ORDER BY seq {order}) AS rn "
            f"FROM change_requests WHERE kind = '{kind}') WHERE rn = 1")


def _appends(src: str, ins: str, field: str, header: str, visible: str) -> str:
    return f"""
SELECT i.tenant_id, i.report_id, i.group_name,
       CAST(coalesce((SELECT max(l.ordinal) FROM {src} l WHERE {_group('l', 'i')}), 0)
            + row_number() OVER (PARTITION BY i.tenant_id, i.report_id, lower(rtrim(i.group_name)) ORDER BY i.seq)
            AS INTEGER) AS ordinal,
       i.{field} AS field, {header} AS header, {visible} AS visible, CAST(0 AS BIGINT) AS created_by
FROM {ins} i"""


def patch(src: str, p: str) -> list[str]:
    return [
        f"{p}req AS ({_per_key('patch', 'DESC')})",
        f"""{p}out AS (
SELECT l.tenant_id, l.report_id, l.group_name, l.ordinal, l.field,
       CASE WHEN r.seq IS NOT NULL THEN r.header ELSE l.header END AS header, l.visible, l.created_by
FROM {src} l LEFT JOIN {p}req r ON {_key('r', 'l')})""",
    ]


def rename(src: str, p: str) -> list[str]:
    return [
        f"""{p}req AS (SELECT r.* FROM change_requests r WHERE r.kind = 'rename'
   AND EXISTS (SELECT 1 FROM {src} l WHERE {_key('l', 'r')}))""",
        f"""{p}mv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, report_id,
   lower(rtrim(group_name)), lower(rtrim(field)) ORDER BY seq DESC) AS rn FROM {p}req) WHERE rn = 1)""",
        f"""{p}nei AS (SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY r.tenant_id, r.report_id,
   lower(rtrim(r.group_name)), lower(rtrim(r.new_field)) ORDER BY r.seq) AS rn
   FROM change_requests r WHERE r.kind = 'rename'
   AND NOT EXISTS (SELECT 1 FROM {src} l WHERE {_key('l', 'r')})
   AND NOT EXISTS (SELECT 1 FROM {src} l WHERE {_key('l', 'r', 'field', 'new_field')})) WHERE rn = 1)""",
        f"""{p}out AS (
SELECT l.tenant_id, l.report_id, l.group_name, l.ordinal,
       CASE WHEN m.seq IS NOT NULL THEN m.new_field ELSE l.field END AS field,
       CASE WHEN m.seq IS NOT NULL THEN m.header ELSE l.header END AS header,
       CASE WHEN m.seq IS NOT NULL THEN true ELSE l.visible END AS visible, l.created_by
FROM {src} l LEFT JOIN {p}mv m ON {_key('m', 'l')}
UNION ALL {_appends(src, p + 'nei', 'new_field', 'i.header', 'true')})""",
    ]


def append(src: str, p: str) -> list[str]:
    return [
        f"""{p}ins AS (SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY r.tenant_id, r.report_id,
   lower(rtrim(r.group_name)), lower(rtrim(r.field)) ORDER BY r.seq) AS rn
   FROM change_requests r WHERE r.kind = 'append'
   AND NOT EXISTS (SELECT 1 FROM {src} l WHERE {_key('l', 'r')})) WHERE rn = 1)""",
        f"{p}out AS (SELECT {COLS} FROM {src} UNION ALL {_appends(src, p + 'ins', 'field', 'i.header', 'true')})",
    ]


def hide(src: str, p: str) -> list[str]:
    return [
        f"""{p}ins AS (SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY r.tenant_id, r.report_id,
   lower(rtrim(r.group_name)), lower(rtrim(r.field)) ORDER BY r.seq) AS rn
   FROM change_requests r WHERE r.kind = 'hide'
   AND NOT EXISTS (SELECT 1 FROM {src} l WHERE {_key('l', 'r')})) WHERE rn = 1)""",
        f"""{p}out AS (
SELECT l.tenant_id, l.report_id, l.group_name, l.ordinal, l.field, l.header,
       CASE WHEN EXISTS (SELECT 1 FROM change_requests r WHERE r.kind = 'hide' AND {_key('r', 'l')})
            THEN false ELSE l.visible END AS visible, l.created_by
FROM {src} l
UNION ALL {_appends(src, p + 'ins', 'field', 'i.field', 'false')})""",
    ]


def reorder(src: str, p: str) -> list[str]:
    return [
        f"{p}req AS ({_per_key('order', 'DESC')})",
        f"""{p}mx AS (SELECT tenant_id, report_id, lower(rtrim(group_name)) AS g, max(ordinal) AS mx
   FROM {p}req GROUP BY 1, 2, 3)""",
        f"""{p}t AS (
SELECT l.*, m.mx, r.ordinal AS target, m.mx IS NOT NULL AND r.seq IS NULL AS unlisted
FROM {src} l
LEFT JOIN {p}mx m ON m.tenant_id = l.tenant_id AND m.report_id = l.report_id AND m.g = lower(rtrim(l.group_name))
LEFT JOIN {p}req r ON {_key('r', 'l')})""",
        f"""{p}out AS (
SELECT tenant_id, report_id, group_name,
       CAST(CASE WHEN mx IS NULL THEN ordinal WHEN target IS NOT NULL THEN target
            ELSE mx + row_number() OVER (PARTITION BY tenant_id, report_id, lower(rtrim(group_name)), unlisted
                                         ORDER BY ordinal NULLS FIRST, field NULLS FIRST, header NULLS FIRST)
            END AS INTEGER) AS ordinal,
       field, header, visible, created_by
FROM {p}t)""",
    ]


def chain(*phases) -> str:
    ctes, src = [], "report_columns"
    for i, phase in enumerate(phases):
        p = f"s{i}_"
        ctes += phase(src, p)
        src = f"{p}out"
    return "WITH " + ",\n".join(ctes) + f"\nSELECT {COLS} FROM {src}"


PATCH_HEADERS_SQL = chain(patch)
RENAME_FIELDS_SQL = chain(rename)
APPEND_FIELDS_SQL = chain(append)
HIDE_FIELDS_SQL = chain(hide)
REORDER_FIELDS_SQL = chain(reorder)
HARMONIZE_LAYOUT_SQL = chain(patch, rename, append, hide, reorder)

PREVIEW_LAYOUT_CHANGES_SQL = f"""
SELECT {COLS}, count(*) FILTER (WHERE was) AS copies_before, count(*) FILTER (WHERE NOT was) AS copies_after
FROM (SELECT {COLS}, true AS was FROM report_columns UNION ALL SELECT {COLS}, false FROM ({HARMONIZE_LAYOUT_SQL}))
GROUP BY {COLS} HAVING count(*) FILTER (WHERE was) <> count(*) FILTER (WHERE NOT was)
"""

CHECK_LOST_ACCENTS_SQL = """
SELECT tenant_id, report_id, group_name, field, header,
       CASE WHEN contains(lower(header), lower('N?mero')) THEN 'N?mero'
            WHEN contains(lower(header), lower('Antig?edad')) THEN 'Antig?edad'
            WHEN contains(lower(header), lower('A?o')) THEN 'A?o' END AS word
FROM report_columns
WHERE contains(lower(header), lower('N?mero')) OR contains(lower(header), lower('Antig?edad'))
   OR contains(lower(header), lower('A?o'))
"""

CHECK_PATCH_CONFLICTS_SQL = (
    HARMONIZE_LAYOUT_SQL.replace("\nSELECT " + COLS + " FROM s4_out", ",\nharmonized AS (SELECT * FROM s4_out)")
    + f""",
pr AS ({_per_key('patch', 'DESC')})
SELECT h.tenant_id, h.report_id, h.group_name, h.field, h.header, pr.header AS expected
FROM harmonized h JOIN pr ON {_key('pr', 'h')}
WHERE pr.header IS NOT NULL AND h.header IS NOT NULL AND rtrim(h.header) <> rtrim(pr.header)
"""
)

CHECK_REQUIRED_FIELDS_SQL = """
WITH d AS (SELECT * FROM report_columns WHERE tenant_id = 0),
g AS (SELECT DISTINCT tenant_id, report_id, lower(rtrim(group_name)) AS g FROM report_columns WHERE tenant_id <> 0)
SELECT DISTINCT g.tenant_id, d.report_id, d.group_name, d.field
FROM g JOIN d ON d.report_id = g.report_id AND lower(rtrim(d.group_name)) = g.g
WHERE NOT EXISTS (SELECT 1 FROM report_columns l WHERE l.tenant_id = g.tenant_id AND l.report_id = g.report_id
                  AND lower(rtrim(l.group_name)) = g.g AND lower(rtrim(l.field)) = lower(rtrim(d.field)))
"""

RESOLVE_REPORT_LAYOUT_SQL = """
WITH own AS (SELECT l.*, l.tenant_id AS source_tenant FROM report_columns l
             WHERE l.tenant_id IN (SELECT tenant_id FROM tenants)),
dg AS (SELECT DISTINCT report_id, group_name FROM report_columns WHERE tenant_id = 0),
fb AS (
  SELECT t.tenant_id, d.report_id, d.group_name, d.ordinal, d.field, d.header, d.visible, d.created_by,
         CAST(0 AS BIGINT) AS source_tenant
  FROM tenants t JOIN dg ON true JOIN report_columns d
    ON d.tenant_id = 0 AND d.report_id = dg.report_id AND d.group_name = dg.group_name
  WHERE NOT EXISTS (SELECT 1 FROM report_columns o WHERE o.tenant_id = t.tenant_id
                    AND o.report_id = dg.report_id AND o.group_name = dg.group_name)
),
allrows AS (SELECT tenant_id, report_id, group_name, ordinal, field, header, visible, source_tenant FROM own
            UNION ALL
            SELECT tenant_id, report_id, group_name, ordinal, field, header, visible, source_tenant FROM fb)
SELECT tenant_id, report_id, group_name,
       CAST(row_number() OVER (PARTITION BY tenant_id, report_id, group_name
                               ORDER BY ordinal NULLS FIRST, field NULLS FIRST, header NULLS FIRST) AS INTEGER)
         AS position,
       field, header, source_tenant
FROM allrows WHERE visible
"""

LAYOUT_COUNTS_SQL = """
SELECT report_id, count(*) AS rows, count(DISTINCT tenant_id) AS tenants FROM report_columns GROUP BY report_id
UNION ALL
SELECT NULL, count(*), count(DISTINCT tenant_id) FROM report_columns
"""

TEXT_LENGTHS_SQL = r"""
WITH t AS (SELECT option_name AS text FROM selections WHERE option_name IS NOT NULL
           UNION SELECT header FROM report_columns WHERE header IS NOT NULL)
SELECT text, CAST(length(text) AS INTEGER) AS chars,
       CAST(2 * length(text) + 2 * len(regexp_extract_all(text, '[\x{10000}-\x{10FFFF}]')) AS INTEGER)
         AS utf16_bytes,
       substring(text, 1, 40) AS prefix40, ends_with(text, ' ') AS trailing_spaces
FROM t
"""
