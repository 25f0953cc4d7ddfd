-- uses: daily_cost_spikes
SELECT * EXCLUDE (cost_anomaly_flag) FROM daily_cost_spikes WHERE cost_anomaly_flag
