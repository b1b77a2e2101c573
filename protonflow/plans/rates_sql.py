"""DuckDB reference queries for the jobs in ``rates``."""

from protonflow.plans.shared_sql import TIME_ORIGIN, WITH, flow_bin

SECOND_BIN = "least(greatest(coalesce(timestamp, 0), 20899), 31501) - 20900"

_RATES = """SELECT timestamp, count(event_id) AS n_all, count(*) FILTER (cut1) AS n_cut1
FROM seconds LEFT JOIN flagged USING (timestamp) GROUP BY ALL"""

RATE_COMPARISON = f"{WITH} {_RATES}"

PROJECT_TIME_FLAGS = f"""{WITH}
SELECT coalesce(timestamp, 0) AS timestamp, cut1 IS TRUE AS cut1Evaluated,
    cut2 IS TRUE AS cut2Evaluated, cut7 IS TRUE AS cut7Evaluated
FROM flagged"""

RATE_HISTOGRAM = f"""{WITH}
SELECT bin, if(bin BETWEEN 0 AND 10600, 20900 + bin, NULL)::DOUBLE AS center,
    count(event_id) AS entries
FROM range(-1, 10602) bins(bin)
LEFT JOIN (SELECT event_id, {SECOND_BIN} AS bin FROM flagged) USING (bin) GROUP BY ALL"""

RATE_BY_SELECTION = f"""{WITH}
SELECT selection, bin, count(*) AS entries
FROM (SELECT {SECOND_BIN} AS bin,
    unnest(['cut1', 'cut2', 'cut7', 'cut1_and_cut2', 'all_cuts']) AS selection,
    unnest([cut1, cut2, cut7, cut1 AND cut2, all_cuts]) AS passed FROM flagged)
WHERE passed GROUP BY ALL"""

TIME_HISTOGRAM_COARSE = f"""{WITH}
SELECT {flow_bin("timestamp", 30, 20900, 31500)} AS bin, count(*) AS entries
FROM flagged GROUP BY ALL"""

TIME_DISTRIBUTION_AUTO_RANGE = f"""{WITH},
    span AS (SELECT min(timestamp)::HUGEINT AS lo, max(timestamp)::HUGEINT AS hi FROM flagged),
    binned AS (
        SELECT event_id, if(lo = hi, 0, least(10601 * (timestamp - lo) // (hi - lo), 10600)) AS n
        FROM flagged, span WHERE timestamp IS NOT NULL)
SELECT bin, lo + bin * (hi - lo) / 10601 AS bin_start, count(event_id) AS entries
FROM span CROSS JOIN range(10601) bins(bin) LEFT JOIN binned ON n = bin
WHERE lo < hi OR (lo = hi AND bin = 0) GROUP BY ALL"""

TIME_HISTOGRAMS_LABELED = f"""{WITH},
    axes(hist_name, shift, low, high) AS (
        VALUES ('timestamp1', 0, 20899.5e0, 31500.5e0), ('timestamp2', 1000, 19899.5e0, 32500.5e0)),
    binned AS (
        SELECT hist_name AS name, floor(10601 * (timestamp - low - shift) / (high - low)) AS n
        FROM flagged, axes)
SELECT hist_name, bin, low + (bin + 5e-1) * (high - low) / 10601 AS center, count(n) AS entries
FROM axes CROSS JOIN range(10601) bins(bin) LEFT JOIN binned ON name = hist_name AND n = bin
GROUP BY ALL"""

RATE_COMPARISON_BY_DATASET = f"""{WITH},
    spans AS (
        SELECT dataset, unnest(range(min(start_s), max(end_s))) - {TIME_ORIGIN} AS timestamp
        FROM daq_runs WHERE dataset IS NOT NULL GROUP BY dataset)
SELECT dataset, timestamp, count(event_id) AS n_all, count(*) FILTER (cut1) AS n_cut1
FROM spans LEFT JOIN (FROM flagged JOIN daq_runs USING (run_id)) USING (dataset, timestamp)
GROUP BY ALL"""

INCREMENTAL_RATE_STORE = f"""{WITH}
SELECT run_id, timestamp, count(*) AS n_all, count(*) FILTER (cut1) AS n_cut1,
    count(DISTINCT load_s) AS n_loads, max(load_s) AS last_load_s
FROM (SELECT *, floor(epoch_us(received_at) / 36e8)::BIGINT * 3600 AS load_s FROM flagged)
WHERE timestamp IS NOT NULL GROUP BY ALL"""

RATE_SPIKES = f"""{WITH}
SELECT timestamp, n_all,
    median(n_all) OVER (ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND 30 FOLLOWING) AS baseline,
    n_all - baseline > 5 * sqrt(baseline + 1) AS is_spike
FROM ({_RATES})"""

LUMINOSITY_NORMALISED_RATE = f"""{WITH},
    counts AS (
        SELECT section_id, s.run_id, start_s, luminosity,
            count(event_id) AS n_all, count(*) FILTER (cut1) AS n_cut1
        FROM good_sections s LEFT JOIN flagged e ON e.run_id = s.run_id
            AND event_info_.timestamp >= start_s AND event_info_.timestamp < end_s
        GROUP BY ALL)
SELECT section_id, run_id, n_all, n_cut1, n_cut1 / luminosity AS yield_per_lumi,
    (sum(n_cut1) OVER so_far)::BIGINT AS cumulative_cut1,
    sum(luminosity) OVER so_far AS cumulative_lumi
FROM counts WINDOW so_far AS (ORDER BY start_s, section_id)"""
