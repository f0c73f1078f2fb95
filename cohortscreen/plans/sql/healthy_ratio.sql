SELECT ratio FROM {{latest_ratio}} WHERE predicate = 'healthy'
