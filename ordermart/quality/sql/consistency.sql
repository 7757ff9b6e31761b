SELECT metric AS rule, value AS pass_pct FROM monitored WHERE dimension = 'consistency'
