"""DuckDB SQL equivalents of the queries in ``reddit``."""

from townwire.queries.common_sql import (
    ARRIVAL_ORDER,
    LANDING_CTES,
    extract_json_count,
    qualify_first_row,
)

_TREE_KEY = "run_id, municipality, post_id"

# Defines the `placed` CTE: comments reachable from a root, each with its path from that root.
TREE_CTES = f"""
nodes AS (
    SELECT run_id, municipality, parent_key AS post_id, id AS comment_id,
           item ->> 'parent_id' AS parent_id, item ->> 'body' AS body, [fetch_id, pos] AS arrival,
           coalesce(item ->> '$.author.name', 'Deleted') AS author, {extract_json_count("score")} AS upvotes
    FROM items
    WHERE source = 'reddit' AND kind = 'comments' AND id IS NOT NULL
      AND (item ->> 'is_more') IS DISTINCT FROM 'true'
    {qualify_first_row("run_id, municipality, parent_key, id", ARRIVAL_ORDER)}),
placed AS (
    SELECT *, 1 AS depth, arrival AS path, [comment_id] AS lineage
    FROM nodes WHERE parent_id IS NULL
    UNION ALL
    SELECT n.*, depth + 1, path || n.arrival, list_append(lineage, n.comment_id)
    FROM nodes n JOIN placed p
      ON n.run_id = p.run_id AND n.municipality = p.municipality AND n.post_id = p.post_id
     AND n.parent_id = p.comment_id)"""

# Defines the `marked` CTE: timestamped post observations, each with the high-water mark
# before its run and whether it passes that filter.
WATERMARK_CTES = """
timed AS (SELECT * FROM sightings WHERE source = 'reddit' AND created_utc IS NOT NULL),
marked AS (
    SELECT *, coalesce(created_utc > mark_before, true) AS passes
    FROM (SELECT *, greatest(
              (SELECT max(mark) FROM ingest_state s
               WHERE s.source = 'reddit' AND s.municipality = t.municipality),
              (SELECT max(created_utc) FROM timed e
               WHERE e.municipality = t.municipality AND e.run_id < t.run_id)) AS mark_before
          FROM timed t))"""

FLATTEN_COMMENT_TREE = f"""
WITH RECURSIVE {LANDING_CTES}, {TREE_CTES}
SELECT {_TREE_KEY}, comment_id, parent_id, depth,
       row_number() OVER (PARTITION BY {_TREE_KEY} ORDER BY depth, path) AS comment_no, author, upvotes
FROM placed"""

REPLY_SUBTREE_TOTALS = f"""
WITH RECURSIVE {LANDING_CTES}, {TREE_CTES}
SELECT {_TREE_KEY}, ancestor AS comment_id, lineage[1] AS root_id, count(*) - 1 AS n_descendants,
       max(depth) - min(depth) AS height, coalesce(sum(upvotes), 0)::BIGINT AS subtree_upvotes
FROM (SELECT *, unnest(lineage) AS ancestor FROM placed) GROUP BY ALL"""

POSTS_LOST_TO_MARK = f"""
WITH {LANDING_CTES}, {WATERMARK_CTES}
SELECT id AS platform_id, run_id, municipality, title, mark_before - created_utc AS seconds_behind
FROM marked
WHERE id NOT IN (SELECT id FROM marked WHERE passes)
  AND NOT EXISTS (FROM post_archive a WHERE dataset = 'reddit' AND a.platform_id = id)
{qualify_first_row("id", ARRIVAL_ORDER)}"""

REDDIT_HIGH_WATER_MARKS = f"""
WITH {LANDING_CTES}
SELECT municipality, max(mark) AS mark
FROM (SELECT source, municipality, mark FROM ingest_state
      UNION ALL SELECT source, municipality, created_utc FROM sightings)
WHERE source = 'reddit' AND mark IS NOT NULL GROUP BY municipality"""
