FROM ${daily_run}
