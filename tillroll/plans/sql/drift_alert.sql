SELECT status, drift_days, max_psi,
       printf('%s: critical drift on %d of %d measured days before 2026-10-01; highest PSI %.4f',
              status, drift_days, measured_days, max_psi) AS message
FROM (
    SELECT count(*) AS measured_days, count(*) FILTER (psi >= 0.25) AS drift_days, coalesce(max(psi), 0) AS max_psi,
           if(drift_days > 0, 'ALERT', 'OK') AS status
    FROM $stream_monitor_drift
    WHERE metric_date BETWEEN DATE '2026-09-24' AND DATE '2026-09-30'
)
