SELECT metric AS entity, value::BIGINT AS duplicates FROM monitored WHERE dimension = 'uniqueness'
