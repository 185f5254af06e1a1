"""Reference SQL (DuckDB dialect) for the feature histograms."""

from ledgerflow.plans.learning.embeddings import HISTOGRAM_BINS

VALUE_HISTOGRAM_SQL = f"""
WITH v AS (
  SELECT CAST(unnest(range(len(embedding))) AS INTEGER) AS feature,
         CAST(unnest(embedding) AS DOUBLE) AS value
  FROM embeddings
),
nn AS (SELECT * FROM v WHERE value IS NOT NULL),
r AS (SELECT feature, MIN(value) AS lo, MAX(value) AS hi FROM nn GROUP BY feature),
b AS (
  SELECT nn.feature, r.lo, (r.hi - r.lo) / {HISTOGRAM_BINS} AS width,
    CASE WHEN r.hi = r.lo THEN 1
         ELSE LEAST(CAST(floor((nn.value - r.lo) / (r.hi - r.lo) * {HISTOGRAM_BINS}) AS INTEGER) + 1,
                    {HISTOGRAM_BINS}) END AS bin
  FROM nn JOIN r USING (feature)
)
SELECT feature, bin, lo + (bin - 1) * width AS lower, COUNT(*) AS count
FROM b GROUP BY feature, bin, lo, width"""
