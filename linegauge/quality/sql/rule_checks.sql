-- One row per log row and rule.
SELECT station_id,
       unnest(['vin_complete', 'vin_length', 'timestamp_complete', 'duration_nonnegative']) AS rule,
       unnest([vin IS NOT NULL, length(vin) = 17, ts IS NOT NULL, seconds >= 0]) AS ok
FROM cleaned
