"""Football domain logic: DataFrame transformations and the jobs that write their results."""
