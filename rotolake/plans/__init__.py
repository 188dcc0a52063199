"""Domain jobs: functions from league DataFrames to report DataFrames."""
