"""DuckDB SQL equivalents of the queries in ``streets``."""

from townwire.queries.common_sql import (
    LANDING_CTES,
    qualify_first_row,
    folded,
    parse_timestamp,
    strip_whitespace,
    words,
)

_SORT_NO = (
    "row_number() OVER (PARTITION BY municipality ORDER BY parish, street) AS sort_no"
)
_STORED_STREETS_CTE = """
lines AS (SELECT municipality, coalesce(parish, '') AS parish, street FROM stored_streets)"""
_NAME_PARTS = ", ".join(
    f"nullif(nullif({strip_whitespace(column)}, ''), 'nan')"
    for column in ("art_tipo", "pri_prep", "art_titulo", "seg_prep", "art_desig")
)

_LOOKUP_CTES = f"""
overrides AS (FROM parish_lookups WHERE kind = 'override' AND postcode IS NOT NULL),
listed AS (
    SELECT municipality, postcode, upper(replace(regexp_replace(
               coalesce({strip_whitespace("parish")}, ''), '^União das [fF]reguesias de ', ''), 'ß', 'SS'))
           AS parish
    FROM postcode_parishes WHERE municipality IS NOT NULL AND postcode IS NOT NULL),
lookup AS (
    SELECT *, 'list' AS origin FROM listed ANTI JOIN overrides USING (municipality, postcode)
    UNION SELECT municipality, postcode, parish, 'override' FROM overrides)"""

_REGISTRY_CTE = rf"""
registry AS (
    SELECT *, try_cast(head || repeat('0', 3 - length(tail)) || tail AS BIGINT) AS postcode,
           concat_ws(' ', {_NAME_PARTS}) AS street
    FROM (SELECT *, {strip_whitespace("cp4")} AS head, {strip_whitespace("cp3")} AS tail FROM postal_registry)
    WHERE head SIMILAR TO '\d+' AND tail SIMILAR TO '\d+' AND postcode IS NOT NULL)"""

_GAZETTEER_CTES = f"""{_LOOKUP_CTES}, {_REGISTRY_CTE},
built AS (
    SELECT municipality, parish, street FROM registry JOIN lookup USING (postcode)
    WHERE street <> ''
    UNION SELECT municipality, parish, name FROM parish_lookups
    WHERE kind = 'addition' AND name IS NOT NULL)"""

_ROAD_CTES = f"""{LANDING_CTES},
roads AS (
    SELECT municipality, parent_key AS area, item ->> '$.tags.name' AS street, run_id FROM items
    WHERE source = 'map' AND street IS NOT NULL AND (item ->> '$.tags.highway') IS NOT NULL),
aliases AS (SELECT municipality, name AS area, parish FROM parish_lookups WHERE kind = 'alias')"""


def _merge_ctes(base_cte: str) -> str:
    return f"""{_ROAD_CTES},
    merged AS (
        SELECT municipality, parish, min(street) AS street, bool_or(is_base) AS in_base,
               bool_or(NOT is_base) AS in_map, count(DISTINCT street) AS n_spellings
        FROM (SELECT municipality, parish, street, true AS is_base FROM {base_cte}
              UNION ALL
              SELECT municipality, parish, street, false
              FROM roads JOIN aliases USING (municipality, area))
        GROUP BY municipality, parish, {folded("street")})"""


_MENTION_CTES = f"""
street_keys AS MATERIALIZED (
    SELECT municipality, wanted, count(DISTINCT nullif(parish, '')) AS n_parishes,
           max(parish) AS last_parish
    FROM (SELECT *, {words("street")} AS wanted FROM stored_streets)
    WHERE len(wanted) > 0 GROUP BY ALL),
prose AS MATERIALIZED (
    SELECT *, array_to_string(found, ' ') AS joined
    FROM (SELECT record_no, municipality, unnest([{words("title")}, {words("text")}]) AS found
          FROM post_archive)),
mentions AS (
    SELECT record_no, array_to_string(wanted, ' ') AS street_key, municipality,
           sum(len(list_filter(range(1, len(found) + 1),
                               lambda i: found[i:i + len(wanted) - 1] = wanted)))::BIGINT
           AS n_mentions,
           n_parishes, if(n_parishes = 1, last_parish, NULL) AS parish
    FROM prose JOIN street_keys USING (municipality)
    WHERE contains(joined, street_key) GROUP BY ALL HAVING n_mentions > 0)"""

BUILD_GAZETTEER = f"WITH {_GAZETTEER_CTES} SELECT *, {_SORT_NO} FROM built"

MERGE_GAZETTEER = f"""
WITH {_STORED_STREETS_CTE}, {_merge_ctes("lines")} SELECT municipality, parish, street, {_SORT_NO} FROM merged"""

BUILD_AND_MERGE_GAZETTEER = (
    f"WITH {_GAZETTEER_CTES}, {_merge_ctes('built')} SELECT * FROM merged"
)

GAZETTEER_GROWTH = f"""
WITH {_STORED_STREETS_CTE}, {_merge_ctes("lines")}
SELECT municipality, parish, coalesce(n_lines, 0) AS n_before, n_after, n_after - n_before AS growth
FROM (SELECT municipality, parish, count(*) AS n_after FROM merged WHERE parish <> '' GROUP BY ALL)
LEFT JOIN (SELECT municipality, parish, count(*) AS n_lines FROM lines GROUP BY ALL)
USING (municipality, parish)"""

MAP_STREET_NAMES = f"""
WITH {_ROAD_CTES}
SELECT *, EXISTS (FROM aliases a WHERE a.municipality = n.municipality AND a.area = n.area)
          AS has_alias
FROM (SELECT municipality, area, street, count(*) AS n_items, max(run_id) AS last_run_id
      FROM roads GROUP BY ALL) n"""

POSTCODE_LOOKUP = f"""
WITH {_LOOKUP_CTES}
SELECT *, count(*) OVER (PARTITION BY municipality, postcode) AS n_parishes FROM lookup"""

POSTCODES_WITHOUT_PARISH = f"""
WITH {_LOOKUP_CTES}, {_REGISTRY_CTE},
localities AS (
    SELECT postcode, localidade AS locality FROM registry WHERE localidade IS NOT NULL
    GROUP BY postcode, localidade {qualify_first_row("postcode", "count(*) DESC, localidade")})
SELECT postcode,
       if(postcode IN (SELECT postcode FROM lookup), 'blank_parish', 'unlisted') AS reason,
       n_lines, locality
FROM (SELECT postcode, count(*) AS n_lines FROM registry GROUP BY postcode)
LEFT JOIN localities USING (postcode)
WHERE postcode NOT IN (SELECT postcode FROM lookup WHERE parish <> '')"""

DROPPED_REGISTRY_LINES = f"""
WITH {_LOOKUP_CTES}, {_REGISTRY_CTE}
SELECT line_no, postcode, street, if(street = '', 'no_street', 'unlisted_postcode') AS reason
FROM registry WHERE street = '' OR postcode NOT IN (SELECT postcode FROM lookup)
UNION ALL
SELECT line_no, NULL, concat_ws(' ', {_NAME_PARTS}), 'bad_postcode'
FROM postal_registry ANTI JOIN registry USING (line_no)"""

AUDIT_POSTCODE_OVERRIDES = f"""
WITH {_LOOKUP_CTES}, {_REGISTRY_CTE}
SELECT line_no, municipality, postcode, parish,
       CASE WHEN n_lines = 0 THEN 'unused' WHEN known = [parish] THEN 'redundant'
            WHEN known IS NULL OR known = [''] THEN 'fills_gap' ELSE 'corrects' END AS effect,
       n_lines
FROM (SELECT *, (SELECT count(*) FROM registry r WHERE r.postcode = o.postcode) AS n_lines,
             (SELECT list(DISTINCT l.parish) FROM listed l
              WHERE l.municipality = o.municipality AND l.postcode = o.postcode) AS known
      FROM parish_lookups o WHERE kind = 'override')"""

SUGGEST_AREA_ALIASES = f"""
WITH {_ROAD_CTES},
mapped AS (
    SELECT DISTINCT municipality, area, {folded("street")} AS name
    FROM roads ANTI JOIN aliases USING (municipality, area)),
homes AS (
    SELECT municipality, {folded("street")} AS name, any_value(parish) AS home
    FROM stored_streets WHERE parish <> '' GROUP BY ALL HAVING count(DISTINCT parish) = 1),
votes AS (
    SELECT municipality, area, home, count(*) AS n FROM mapped JOIN homes USING (municipality, name)
    GROUP BY municipality, area, home {qualify_first_row("municipality, area", "n DESC, home")})
SELECT municipality, area, count(*) AS n_streets, home AS parish, coalesce(n, 0) AS n_shared
FROM mapped LEFT JOIN votes USING (municipality, area) GROUP BY ALL"""

STREETS_PER_PARISH = f"""
WITH {_STORED_STREETS_CTE}, streets AS (SELECT DISTINCT * FROM lines)
SELECT municipality, 'parish' AS level, parish, count(*) AS n_streets,
       count(DISTINCT nullif(parish, '')) AS n_parishes
FROM streets GROUP BY municipality, parish
UNION ALL
SELECT municipality, 'municipality', '', count(*), count(DISTINCT nullif(parish, ''))
FROM streets GROUP BY municipality"""

STREET_SPELLING_VARIANTS = f"""
WITH {_STORED_STREETS_CTE}
SELECT municipality, parish, street, folded, min(street) OVER same_name AS kept, n_lines
FROM (SELECT *, {folded("street")} AS folded, count(*) AS n_lines FROM lines GROUP BY ALL)
WINDOW same_name AS (PARTITION BY municipality, parish, folded)
QUALIFY count(*) OVER same_name > 1"""

STREET_MENTIONS = f"WITH {_MENTION_CTES} SELECT * FROM mentions"

PARISH_WEEKLY_MENTIONS = f"""
WITH {_MENTION_CTES},
weekly AS (
    SELECT m.*, date_trunc('week', {parse_timestamp("created_at")})::DATE AS week_start
    FROM mentions m JOIN post_archive USING (record_no) WHERE parish IS NOT NULL)
SELECT municipality, parish, week_start, count(DISTINCT record_no) AS n_records,
       count(DISTINCT street_key) AS n_streets,
       first(street_key ORDER BY n DESC, street_key) AS top_street
FROM (SELECT *, count(*) OVER (PARTITION BY municipality, parish, week_start, street_key) AS n
      FROM weekly WHERE week_start IS NOT NULL)
GROUP BY ALL"""
