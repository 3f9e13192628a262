FROM ${warehouse/agg_shift_performance}
