SELECT * FROM ({overall_standings})
