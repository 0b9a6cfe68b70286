-- Time per stage and per run, and whether the run took longer than three hours.
SELECT campaign_id, MIN(run_date) AS run_date, dag_run_id,
       MIN(started_at) AS started_at, MAX(ended_at) AS ended_at,
       (epoch_us(MAX(ended_at)) - epoch_us(MIN(started_at))) / 1e6 AS run_seconds,
       (epoch_us(MAX(ended_at) FILTER (WHERE stage = 'build')) - epoch_us(MIN(started_at) FILTER (WHERE stage = 'build'))) / 1e6 AS build_seconds,
       (epoch_us(MAX(ended_at) FILTER (WHERE stage = 'validate')) - epoch_us(MIN(started_at) FILTER (WHERE stage = 'validate'))) / 1e6 AS validate_seconds,
       (epoch_us(MAX(ended_at) FILTER (WHERE stage = 'send')) - epoch_us(MIN(started_at) FILTER (WHERE stage = 'send'))) / 1e6 AS send_seconds,
       (epoch_us(MAX(ended_at) FILTER (WHERE stage = 'report')) - epoch_us(MIN(started_at) FILTER (WHERE stage = 'report'))) / 1e6 AS report_seconds,
       (epoch_us(MAX(ended_at)) - epoch_us(MIN(started_at))) / 1e6 > 10800 AS over_deadline
FROM stage_runs
GROUP BY campaign_id, dag_run_id
