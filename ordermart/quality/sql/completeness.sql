SELECT metric AS feature, value AS completeness_pct FROM monitored WHERE dimension = 'completeness'
