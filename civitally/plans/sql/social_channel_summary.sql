-- Four social measures per platform with a total.
WITH s AS (SELECT DISTINCT * FROM social_weekly), m AS (
  SELECT 'Audience last' AS title, platform, audience_last AS v FROM s
  UNION ALL SELECT 'Total engagements', platform, engagements_total FROM s
  UNION ALL SELECT 'Total audience gained', platform, audience_gained_total FROM s
  UNION ALL SELECT 'Total impressions', platform, impressions_total FROM s
), t AS (
  SELECT title,
    CAST(coalesce(sum(v) FILTER (WHERE platform = 'twitter'), 0) AS BIGINT) AS twitter,
    CAST(coalesce(sum(v) FILTER (WHERE platform = 'instagram'), 0) AS BIGINT) AS instagram,
    CAST(coalesce(sum(v) FILTER (WHERE platform = 'facebook'), 0) AS BIGINT) AS facebook,
    CAST(coalesce(sum(v) FILTER (WHERE platform = 'linkedin'), 0) AS BIGINT) AS linkedin
  FROM m GROUP BY title
)
SELECT title, twitter, instagram, facebook, linkedin, twitter + instagram + facebook + linkedin AS total FROM t
