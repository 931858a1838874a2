"""Cross-check SQL (DuckDB dialect) for the creative queries, over views named
like the input tables."""

from spendlens.plans.spend_sql import compose

_PATHS = ("$.video_data.call_to_action.value.link", "$.video_data.link",
          "$.link_data.call_to_action.value.link", "$.link_data.link",
          "$.photo_data.call_to_action.value.link", "$.photo_data.link")

# cl: landing link per creative; ld: links with their network location.
LINKS = ["""cl AS (
  SELECT DISTINCT ad_account_id, adcreative_id, coalesce(
""" + ",\n".join(f"    nullif(json_extract_string(s, '{p}'), '')" for p in _PATHS) + """,
    nullif(json_extract_string(a, '$.link_urls[0].website_url'), '')) AS link
  FROM (SELECT ad_account_id, adcreative_id,
               CASE WHEN json_valid(object_story_spec) THEN object_story_spec END AS s,
               CASE WHEN json_valid(asset_feed_spec) THEN asset_feed_spec END AS a
        FROM ad_creatives)
)""", r"""ld AS (
  SELECT adcreative_id, ad_account_id, link,
         regexp_extract(link, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1) AS domain
  FROM cl WHERE link IS NOT NULL
)"""]

CREATIVE_LINK_SQL = compose(LINKS, select="SELECT * FROM cl")

LINK_DOMAIN_SQL = compose(LINKS, select="SELECT * FROM ld")

DOMAINS_PER_ACCOUNT_SQL = compose(LINKS, ["""dd AS (
  SELECT ad_account_id, string_agg(DISTINCT domain, ', ' ORDER BY domain) AS unique_domains,
         count(DISTINCT domain) AS n_domains
  FROM ld WHERE domain <> '' GROUP BY 1
)"""], select="""
SELECT a.ad_account_id, coalesce(dd.unique_domains, '') AS unique_domains,
       coalesce(dd.n_domains, 0) AS n_domains
FROM (SELECT DISTINCT ad_account_id FROM ad_creatives) a
LEFT JOIN dd ON dd.ad_account_id = a.ad_account_id""")

OBJECTIVES_PER_ACCOUNT_SQL = """
SELECT ad_account_id, string_agg(DISTINCT objective, ', ' ORDER BY objective) AS campaign_objectives
FROM ad_objects WHERE level = 'campaign' GROUP BY 1
"""

TARGETING_PER_ACCOUNT_SQL = """
SELECT ad_account_id, string_agg(DISTINCT destination_type, ', ' ORDER BY destination_type)
         AS targeting_type
FROM ad_objects WHERE level = 'adset' GROUP BY 1
"""
