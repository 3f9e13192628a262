FROM ${warehouse/silver_inspection_logs}
