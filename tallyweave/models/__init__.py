"""Small models fitted with Spark aggregations. Only fixed-size aggregates reach the driver."""
