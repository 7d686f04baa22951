"""DataFrame operators: tag joins, metrics, profile set operations, keyed-store
writes, order-line attribution and MLlib fits."""
