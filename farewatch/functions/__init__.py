"""Column functions shared by the operators; all are built-in Spark expressions."""

from farewatch.functions.timefuncs import (
    days_between,
    epoch_to_local,
    instant_seconds,
    local_date_of,
    utc_date_of,
    wall_time_epoch,
)

__all__ = ["days_between", "epoch_to_local", "instant_seconds", "local_date_of", "utc_date_of", "wall_time_epoch"]
