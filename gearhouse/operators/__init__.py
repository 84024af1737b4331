"""DataFrame operators: cleansing, checks, keys, star joins, analytics and reports."""
